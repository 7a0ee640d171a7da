WITH $entries,
runs AS (
    SELECT *, year * 12 + month - dense_rank() OVER (PARTITION BY user_id, category_id, type, amount
                                                     ORDER BY first_of_month) AS run
    FROM entries
)
SELECT user_id, category_id, type, amount, min(year * 100 + month) AS first_period,
       max(year * 100 + month) AS last_period, count(DISTINCT first_of_month)::INT AS months,
       count(*) AS transaction_count, max(transaction_date) AS last_date
FROM runs GROUP BY user_id, category_id, type, amount, run
HAVING count(DISTINCT first_of_month) >= 3
