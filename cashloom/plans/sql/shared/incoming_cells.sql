-- The three incoming tables with one row per line and column.
cells AS (
    SELECT 'incoming_users' AS table_name, line_id AS row_id,
           unnest(['username', 'email', 'full_name', 'registration_date', 'last_login',
                   'is_active']) AS column_name,
           unnest([username, email, full_name, registration_date, last_login, is_active]) AS text
    FROM incoming_users
    UNION ALL
    SELECT 'incoming_categories', line_id,
           unnest(['user_id', 'name', 'description', 'type', 'created_at', 'is_active']),
           unnest([user_id::VARCHAR, name, description, type, created_at, is_active])
    FROM incoming_categories
    UNION ALL
    SELECT 'incoming_transactions', line_id,
           unnest(['user_id', 'category_id', 'amount', 'transaction_date', 'description', 'type']),
           unnest([user_id::VARCHAR, category_id::VARCHAR, amount, transaction_date, description, type])
    FROM incoming_transactions
)
