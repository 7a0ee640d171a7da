SELECT *, strftime(transaction_date, '%Y%m')::INT AS year_month FROM ledger_transactions
