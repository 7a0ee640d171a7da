WITH RECURSIVE closing AS (
    SELECT user_id FROM ledger_users SEMI JOIN delete_requests USING (user_id)
), remaining AS (
    FROM ledger_transactions ANTI JOIN closing USING (user_id)
), needed AS (
    (SELECT category_id FROM remaining
     UNION SELECT category_id FROM ledger_categories ANTI JOIN closing USING (user_id))
    UNION
    SELECT parent_category_id FROM needed JOIN ledger_categories USING (category_id)
    WHERE parent_category_id IS NOT NULL
), concerned AS (
    SELECT user_id, 'transaction' AS kind, false AS kept FROM ledger_transactions
    UNION ALL
    SELECT user_id, 'audit', transaction_id IN (SELECT transaction_id FROM remaining)
    FROM transaction_audit_log
    UNION ALL
    SELECT user_id, 'category', category_id IN (FROM needed) FROM ledger_categories
)
SELECT user_id, if(bool_or(kept), 'deactivated', 'removed') AS outcome,
       count(*) FILTER (kind = 'transaction') AS transactions_removed,
       count(*) FILTER (kind = 'audit' AND NOT kept) AS audit_rows_removed,
       count(*) FILTER (kind = 'audit' AND kept) AS audit_rows_kept,
       count(*) FILTER (kind = 'category' AND NOT kept) AS categories_removed,
       count(*) FILTER (kind = 'category' AND kept) AS categories_kept
FROM closing LEFT JOIN concerned USING (user_id)
GROUP BY user_id
