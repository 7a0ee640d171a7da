WITH known_users AS (
    SELECT user_id AS id FROM ledger_users UNION SELECT user_id FROM incoming_users
), known_categories AS (
    SELECT category_id AS id FROM ledger_categories UNION SELECT category_id FROM incoming_categories
), dangling(table_name, row_id, column_name) AS (
    SELECT 'incoming_categories', line_id, 'user_id'
    FROM incoming_categories ANTI JOIN known_users ON id = user_id WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'incoming_categories', line_id, 'parent_category_id'
    FROM incoming_categories ANTI JOIN known_categories ON id = parent_category_id
    WHERE parent_category_id IS NOT NULL
    UNION ALL
    SELECT 'incoming_transactions', line_id, 'user_id'
    FROM incoming_transactions ANTI JOIN known_users ON id = user_id WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'incoming_transactions', line_id, 'category_id'
    FROM incoming_transactions ANTI JOIN known_categories ON id = category_id
    WHERE category_id IS NOT NULL
    UNION ALL
    SELECT 'transaction_audit_log', audit_id, 'user_id'
    FROM transaction_audit_log ANTI JOIN known_users ON id = user_id
    UNION ALL
    SELECT 'transaction_audit_log', audit_id, 'transaction_id'
    FROM transaction_audit_log ANTI JOIN ledger_transactions USING (transaction_id)
)
SELECT table_name, row_id,
       if(column_name = 'transaction_id', 'deleted_transaction', 'foreign_key') AS rule,
       column_name, column_name || ' refers to a row that does not exist' AS message
FROM dangling
