-- The headers of the report for June 2025. Needs entries.
june_headers AS (
    SELECT user_id, username, full_name, 2025 AS report_year, 6 AS report_month,
           coalesce(sum(earned), 0) AS total_income, coalesce(sum(spent), 0) AS total_expense,
           coalesce(sum(net), 0) AS net_balance
    FROM ledger_users LEFT JOIN (FROM entries WHERE first_of_month = '2025-06-01') USING (user_id)
    GROUP BY ALL
)
