SELECT * FROM transaction_audit_log
WHERE transaction_id NOT IN (SELECT transaction_id FROM ledger_transactions
                             INTERSECT SELECT transaction_id FROM delete_requests)
