WITH claims AS (
    SELECT line_id, unnest(['username', 'email']) AS column_name,
           lower(strip_accents(unnest([username, email]))) AS folded
    FROM (SELECT line_id, username, email FROM incoming_users
          UNION ALL SELECT NULL, username, email FROM ledger_users)
)
SELECT 'incoming_users' AS table_name, line_id AS row_id, 'unique_user' AS rule, column_name,
       column_name || ' is already taken' AS message
FROM claims WHERE folded IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY column_name, folded ORDER BY line_id NULLS FIRST) > 1
    AND line_id IS NOT NULL
