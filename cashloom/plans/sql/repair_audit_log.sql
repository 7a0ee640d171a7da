WITH $last_audit_id,
logged AS (
    FROM transaction_audit_log
    QUALIFY audit_id = max(audit_id) OVER (PARTITION BY transaction_id) AND action_type <> 'DELETE'
)
SELECT (FROM last_audit_id) + row_number() OVER (ORDER BY transaction_id) AS audit_id,
       transaction_id, coalesce(t.user_id, l.user_id) AS user_id,
       CASE WHEN l.user_id IS NULL THEN 'INSERT' WHEN t.user_id IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS action_type,
       l.new_amount AS old_amount, t.amount AS new_amount,
       l.new_category_id AS old_category_id, t.category_id AS new_category_id,
       TIMESTAMP '2025-07-17' AS action_timestamp, 'system' AS changed_by
FROM ledger_transactions t FULL JOIN logged l USING (transaction_id)
WHERE (t.user_id, t.amount, t.category_id)
      IS DISTINCT FROM (l.user_id, l.new_amount, l.new_category_id)
