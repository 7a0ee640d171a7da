WITH latest AS (
    FROM transaction_audit_log QUALIFY audit_id = max(audit_id) OVER (PARTITION BY transaction_id)
)
SELECT transaction_id,
       CASE WHEN audit_id IS NULL THEN 'unlogged'
            WHEN amount IS NOT NULL AND action_type = 'DELETE' THEN 'deleted_but_stored'
            WHEN amount IS NULL AND action_type <> 'DELETE' THEN 'missing_delete'
            WHEN amount IS NOT NULL
                 AND (latest.user_id <> e.user_id OR new_amount IS DISTINCT FROM amount
                      OR new_category_id IS DISTINCT FROM category_id) THEN 'values_differ'
       END AS finding,
       audit_id AS last_audit_id, new_amount AS logged_amount, amount AS stored_amount
FROM ledger_transactions e FULL JOIN latest USING (transaction_id)
WHERE finding IS NOT NULL
