WITH RECURSIVE $ancestors,
closed AS (
    SELECT category_id, list_position(visited, next_id) AS entered, visited[entered:] AS members
    FROM ancestors WHERE list_contains(visited, next_id)
)
SELECT category_id, user_id, list_min(members) AS cycle_id, len(members)::INT AS cycle_length,
       entered - 1 AS steps_to_cycle
FROM closed JOIN ledger_categories USING (category_id)
