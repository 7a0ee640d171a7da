WITH counted AS (
    SELECT 'user' AS target, id AS target_id, id IN (SELECT user_id FROM ledger_users) AS is_stored,
           (SELECT count(*) FROM ledger_categories WHERE user_id = id) AS category_refs,
           (SELECT count(*) FROM ledger_transactions WHERE user_id = id) AS transaction_refs,
           (SELECT count(*) FROM transaction_audit_log WHERE user_id = id) AS audit_refs
    FROM (SELECT DISTINCT user_id AS id FROM delete_requests WHERE user_id IS NOT NULL)
    UNION ALL
    SELECT 'category', id, id IN (SELECT category_id FROM ledger_categories),
           (SELECT count(*) FROM ledger_categories WHERE parent_category_id = id),
           (SELECT count(*) FROM ledger_transactions WHERE category_id = id), 0
    FROM (SELECT DISTINCT category_id AS id FROM delete_requests WHERE category_id IS NOT NULL)
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN NOT is_stored THEN 'not_found'
            WHEN category_refs + transaction_refs + audit_refs > 0 THEN 'restricted'
            ELSE 'deletable' END AS outcome
FROM counted
