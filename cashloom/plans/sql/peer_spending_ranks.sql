WITH $entries,
totals AS (
    SELECT e.user_id, lower(trim(name, ' ')) AS category_name, sum(amount) AS total_amount
    FROM entries e JOIN ledger_categories USING (category_id)
    WHERE e.type = 'expense' AND day BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
    GROUP BY ALL
)
SELECT *, rank() OVER (peers ORDER BY total_amount DESC) AS peer_rank,
       count(*) OVER peers AS peer_count,
       total_amount::DOUBLE / (sum(total_amount) OVER peers)::DOUBLE * peer_count AS times_average
FROM totals WINDOW peers AS (PARTITION BY category_name)
