SELECT date, (SELECT count(*) FROM ledger_transactions WHERE transaction_date::DATE = date) AS transaction_count
FROM (SELECT unnest(generate_series(min(transaction_date::DATE), max(transaction_date::DATE),
                                    INTERVAL 1 DAY))::DATE AS date
      FROM ledger_transactions)
