SELECT *, rank() OVER (PARTITION BY user_id ORDER BY transaction_date DESC) AS position
FROM ledger_transactions
WHERE user_id IN (SELECT user_id FROM report_requests WHERE report = 'user_transactions')
