WITH $entries,
totals AS (
    SELECT user_id, category_id, first_of_month, year * 100 + month AS period, sum(amount) AS total
    FROM entries WHERE type = 'expense' GROUP BY ALL
)
SELECT user_id, category_id, this.period, this.total AS total_amount,
       ((((sum(earlier.total) * 200)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(24, 0)
        * 0.01) AS usual_amount
FROM totals this JOIN totals earlier USING (user_id, category_id)
WHERE date_diff('month', earlier.first_of_month, this.first_of_month) BETWEEN 1 AND 6
GROUP BY ALL HAVING count(*) >= 3 AND this.total * count(*) > 2 * sum(earlier.total)
