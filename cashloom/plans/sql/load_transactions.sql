WITH $judged_transaction_lines
SELECT line_id,
       (SELECT coalesce(max(transaction_id), 0)
        FROM (SELECT transaction_id FROM ledger_transactions
              UNION ALL SELECT transaction_id FROM transaction_audit_log))
       + row_number() OVER (ORDER BY line_id) AS transaction_id,
       user_id, category_id, cents::DECIMAL(12, 2) AS amount, dated AS transaction_date, description,
       lower(type) AS type, received_at AS created_at, received_at AS updated_at
FROM judged_lines WHERE good
