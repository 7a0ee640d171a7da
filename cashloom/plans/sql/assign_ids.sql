WITH $judged_transaction_lines
SELECT line_id,
       (SELECT coalesce(max(transaction_id), 0)
        FROM (SELECT transaction_id FROM ledger_transactions
              UNION ALL SELECT transaction_id FROM transaction_audit_log))
       + row_number() OVER (ORDER BY line_id) AS transaction_id,
       (SELECT coalesce(max(audit_id), 0) FROM transaction_audit_log)
       + row_number() OVER (ORDER BY line_id) AS audit_id
FROM judged_lines WHERE good
