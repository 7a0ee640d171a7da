-- The incoming categories that pass all rules, typed. Needs real_dates and WITH RECURSIVE.
sound_categories AS (
    SELECT line_id, category_id, user_id, name, description, lower(type) AS type, parent_category_id,
           if(created_at = 'DEFAULT', received_at, moment) AS created_at,
           is_active <> 'FALSE' AS is_active
    FROM incoming_categories i LEFT JOIN real_dates ON text = i.created_at
    WHERE user_id IN (SELECT user_id FROM ledger_users) AND length(name) <= 50
      AND coalesce(length(description), 0) <= 255 AND lower(i.type) IN ('income', 'expense')
      AND (i.created_at = 'DEFAULT' OR moment IS NOT NULL)
      AND i.is_active IN ('TRUE', 'FALSE', 'DEFAULT')
), rival_categories AS (
    FROM (FROM sound_categories UNION ALL BY NAME FROM ledger_categories)
), unrivalled_categories AS MATERIALIZED (
    FROM sound_categories s
    WHERE NOT EXISTS (FROM rival_categories r
                      WHERE coalesce(r.line_id < s.line_id, true) AND r.category_id = s.category_id)
      AND NOT EXISTS (FROM rival_categories r
                      WHERE coalesce(r.line_id < s.line_id, true) AND r.user_id = s.user_id
                        AND r.type = s.type
                        AND lower(strip_accents(r.name)) = lower(strip_accents(s.name)))
), accepted_categories AS (
    FROM unrivalled_categories
    WHERE parent_category_id IS NULL OR parent_category_id IN (SELECT category_id FROM ledger_categories)
    UNION ALL
    SELECT child.* FROM unrivalled_categories child
    JOIN accepted_categories parent ON parent.category_id = child.parent_category_id AND parent.line_id < child.line_id
)
