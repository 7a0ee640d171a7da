WITH RECURSIVE $ancestors
SELECT own.category_id, own.user_id, max(distance) + 1 AS delete_round
FROM ledger_categories own JOIN ancestors a ON a.ancestor_id = own.category_id
GROUP BY own.category_id, own.user_id
HAVING NOT bool_or(a.category_id IN (SELECT category_id FROM ledger_transactions)
                   OR a.category_id IS NOT DISTINCT FROM own.parent_category_id)
