-- Nulls and repeated ids are left out here; tests with tables built for them cover those.
WITH users AS (
    SELECT 'ledger_users' AS table_name, user_id AS row_id, *,
           user_id > min(user_id) OVER (PARTITION BY lower(strip_accents(username))) AS name_taken,
           user_id > min(user_id) OVER (PARTITION BY lower(strip_accents(email))) AS email_taken
    FROM ledger_users
), categories AS (
    SELECT 'ledger_categories' AS table_name, category_id AS row_id, *,
           category_id > min(category_id)
               OVER (PARTITION BY user_id, lower(type), lower(strip_accents(name))) AS kind_taken
    FROM ledger_categories
), stored AS (
    FROM users UNION ALL BY NAME FROM categories
    UNION ALL BY NAME
    SELECT 'ledger_transactions' AS table_name, transaction_id AS row_id, t.*,
           lower(t.type) <> c.type AS drifted
    FROM ledger_transactions t LEFT JOIN ledger_categories c USING (category_id)
    UNION ALL BY NAME
    SELECT 'transaction_audit_log' AS table_name, audit_id AS row_id, * FROM transaction_audit_log
), looked_up AS (
    SELECT *, user_id NOT IN (SELECT user_id FROM users) AS no_user,
           category_id NOT IN (SELECT category_id FROM categories) AS no_category,
           parent_category_id NOT IN (SELECT category_id FROM categories) AS no_parent
    FROM stored
), verdicts AS (
    SELECT table_name, row_id, unnest([
        if(length(username) > 50, ['too_long', 'username', 'username has over 50 characters'], NULL),
        if(length(email) > 100, ['too_long', 'email', 'email has over 100 characters'], NULL),
        if(length(full_name) > 100,
           ['too_long', 'full_name', 'full_name has over 100 characters'], NULL),
        if(length(name) > 50, ['too_long', 'name', 'name has over 50 characters'], NULL),
        if(length(description) > 255,
           ['too_long', 'description', 'description has over 255 characters'], NULL),
        if(email NOT LIKE '%@%.%',
           ['email_pattern', 'email', 'email needs an @ and a dot after it'], NULL),
        if(lower(type) NOT IN ('income', 'expense'),
           ['enum_domain', 'type', 'type must be income or expense'], NULL),
        if(upper(action_type) NOT IN ('INSERT', 'UPDATE', 'DELETE'),
           ['enum_domain', 'action_type', 'action_type must be INSERT, UPDATE or DELETE'], NULL),
        if(amount <= 0, ['positive_amount', 'amount', 'amount must be above zero'], NULL),
        if(parent_category_id = category_id,
           ['self_parent', 'parent_category_id', 'A category cannot be its own parent'], NULL),
        if(drifted, ['type_match', 'type', 'Transaction type must match category type'], NULL),
        if(name_taken, ['unique_user', 'username', 'username is already taken'], NULL),
        if(email_taken, ['unique_user', 'email', 'email is already taken'], NULL),
        if(kind_taken, ['unique_category', 'name', 'name is already taken'], NULL),
        if(no_user, ['foreign_key', 'user_id', 'user_id refers to a row that does not exist'], NULL),
        if(no_category,
           ['foreign_key', 'category_id', 'category_id refers to a row that does not exist'], NULL),
        if(no_parent, ['foreign_key', 'parent_category_id',
                       'parent_category_id refers to a row that does not exist'], NULL)
    ]) AS fault
    FROM looked_up
)
SELECT table_name, row_id, fault[1] AS rule, fault[2] AS column_name, fault[3] AS message
FROM verdicts WHERE fault IS NOT NULL
