WITH $incoming_cells
SELECT table_name, row_id, 'not_null' AS rule, column_name, column_name || ' is required' AS message
FROM cells WHERE text IS NULL AND column_name NOT IN ('last_login', 'description')
