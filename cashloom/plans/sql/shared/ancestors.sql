-- Each category with itself and everything above it, once each. Needs WITH RECURSIVE.
ancestors AS (
    SELECT category_id, category_id AS ancestor_id, parent_category_id AS next_id, 0 AS distance,
           [category_id] AS visited, name AS path
    FROM ledger_categories
    UNION ALL
    SELECT a.category_id, p.category_id, p.parent_category_id, distance + 1,
           list_append(visited, p.category_id), p.name || ' > ' || path
    FROM ancestors a JOIN ledger_categories p ON p.category_id = a.next_id
    WHERE NOT list_contains(visited, p.category_id)
)
