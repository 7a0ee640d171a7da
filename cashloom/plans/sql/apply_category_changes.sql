WITH judged AS (
    SELECT DISTINCT *,
           is_active IS NOT NULL
           AND (parent_category_id IS NULL
                OR parent_category_id <> category_id
                   AND parent_category_id IN (SELECT category_id FROM ledger_categories)) AS accepted
    FROM category_changes
), winners AS (
    FROM judged WHERE accepted QUALIFY seq = max(seq) OVER (PARTITION BY category_id)
)
SELECT c.* REPLACE (if(w.accepted, w.parent_category_id, c.parent_category_id) AS parent_category_id,
                    if(w.accepted, w.is_active, c.is_active) AS is_active),
       (SELECT count(*) FROM judged j WHERE j.category_id = c.category_id AND j.accepted) AS applied_count,
       (SELECT count(*) FROM judged j WHERE j.category_id = c.category_id AND NOT j.accepted) AS refused_count
FROM ledger_categories c LEFT JOIN winners w ON w.category_id = c.category_id
