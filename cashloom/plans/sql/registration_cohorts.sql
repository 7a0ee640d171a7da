WITH $entries,
member_months AS (
    SELECT user_id, date_trunc('month', registration_date) AS joined,
           unnest(generate_series(joined, TIMESTAMP '2025-06-01', INTERVAL 1 MONTH))::DATE AS first_of_month
    FROM ledger_users
)
SELECT strftime(joined, '%Y%m')::INT AS cohort,
       date_diff('month', joined, first_of_month)::INT AS months_since,
       count(DISTINCT user_id) AS cohort_size,
       count(DISTINCT user_id) FILTER (amount IS NOT NULL) AS active_users,
       count(amount) AS transaction_count, active_users / cohort_size AS retention
FROM member_months LEFT JOIN entries USING (user_id, first_of_month)
GROUP BY joined, first_of_month
