WITH RECURSIVE $ancestors
SELECT * REPLACE (NULL::BIGINT AS parent_category_id)
FROM ledger_categories
WHERE category_id IN (SELECT list_min(visited) FROM ancestors WHERE next_id = category_id)
