WITH RECURSIVE $ancestors,
rooted AS (SELECT a.* FROM ancestors a ANTI JOIN ledger_categories p ON p.category_id = a.next_id)
SELECT category_id, user_id, ancestor_id AS root_category_id, distance AS depth, path
FROM ledger_categories LEFT JOIN rooted USING (category_id)
