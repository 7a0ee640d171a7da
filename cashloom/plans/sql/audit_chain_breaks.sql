WITH linked AS (
    SELECT *, lag(entry) OVER (PARTITION BY transaction_id ORDER BY audit_id) AS previous
    FROM transaction_audit_log entry
)
SELECT audit_id, transaction_id, action_type, previous.audit_id AS previous_audit_id,
       CASE WHEN previous IS NULL AND action_type <> 'INSERT' THEN 'no_insert'
            WHEN action_type = 'INSERT' AND previous.action_type <> 'DELETE' THEN 'second_insert'
            WHEN action_type <> 'INSERT' AND previous.action_type = 'DELETE' THEN 'after_delete'
            WHEN action_type <> 'INSERT'
                 AND (old_amount IS DISTINCT FROM previous.new_amount
                      OR old_category_id IS DISTINCT FROM previous.new_category_id)
            THEN 'old_values_differ' END AS finding
FROM linked WHERE finding IS NOT NULL
