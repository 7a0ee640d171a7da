WITH filled AS (
    UNPIVOT (SELECT 'ledger_users' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ledger_users
             UNION ALL BY NAME
             SELECT 'ledger_categories' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ledger_categories
             UNION ALL BY NAME
             SELECT 'ledger_transactions' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ledger_transactions
             UNION ALL BY NAME
             SELECT 'transaction_audit_log' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM transaction_audit_log)
    ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_count
)
SELECT table_name, column_name,
       NOT regexp_full_match(column_name, 'last_login|description|parent_category_id|(old|new)_.*') AS required,
       row_count, row_count - filled_count AS null_count
FROM filled
