WITH brought AS (
    SELECT 'incoming_users' AS table_name, line_id, 'user_id' AS column_name, user_id AS id,
           user_id IN (SELECT user_id FROM ledger_users) AS is_stored
    FROM incoming_users
    UNION ALL
    SELECT 'incoming_categories', line_id, 'category_id', category_id,
           category_id IN (SELECT category_id FROM ledger_categories)
    FROM incoming_categories
)
SELECT table_name, line_id AS row_id, 'primary_key' AS rule, column_name,
       column_name || ' is already taken' AS message
FROM brought WHERE id IS NOT NULL
QUALIFY is_stored OR line_id > min(line_id) OVER (PARTITION BY table_name, id)
