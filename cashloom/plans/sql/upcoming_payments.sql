WITH $entries,
counted_back AS (
    SELECT *, date_diff('month', first_of_month, DATE '2025-07-01') AS months_ago
    FROM entries WHERE day < DATE '2025-07-01'
    QUALIFY months_ago = dense_rank() OVER (PARTITION BY user_id, category_id, type, amount
                                            ORDER BY first_of_month DESC)
)
SELECT user_id, category_id, type, amount, max(months_ago)::INT AS months,
       (max(day) + INTERVAL 1 MONTH)::DATE AS due_date
FROM counted_back GROUP BY ALL HAVING max(months_ago) >= 3
