FROM ledger_transactions
