SELECT 'incoming_categories' AS table_name, line_id AS row_id, 'unique_category' AS rule,
       'name' AS column_name, 'name is already taken' AS message
FROM (SELECT line_id, user_id, name, type FROM incoming_categories
      UNION ALL SELECT NULL, user_id, name, type FROM ledger_categories)
WHERE user_id IS NOT NULL AND name IS NOT NULL AND type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, lower(strip_accents(name)), lower(type)
                           ORDER BY line_id NULLS FIRST) > 1 AND line_id IS NOT NULL
