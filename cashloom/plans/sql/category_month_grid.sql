WITH $entries,
grid AS (
    SELECT own.user_id, category_id, name AS category_name, own.type AS category_type,
           sum(if(month = 1, amount, 0)) AS jan, sum(if(month = 2, amount, 0)) AS feb,
           sum(if(month = 3, amount, 0)) AS mar, sum(if(month = 4, amount, 0)) AS apr,
           sum(if(month = 5, amount, 0)) AS may, sum(if(month = 6, amount, 0)) AS jun,
           coalesce(sum(amount), 0) AS total_amount
    FROM ledger_categories own
    LEFT JOIN (FROM entries WHERE year = 2025 AND month <= 6) USING (category_id)
    GROUP BY ALL
)
SELECT *, total_amount::DOUBLE
          / nullif(sum(total_amount) OVER (PARTITION BY user_id, category_type), 0)::DOUBLE AS share
FROM grid
