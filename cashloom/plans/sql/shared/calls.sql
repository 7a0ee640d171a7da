-- The distinct requests of stored users, with their choices in lower case.
calls AS (
    SELECT DISTINCT r.* REPLACE (lower(type) AS type, lower(granularity) AS granularity), username
    FROM report_requests r JOIN ledger_users u ON u.user_id = r.user_id
)
