WITH $entries,
named AS (
    SELECT e.*, lower(trim(name, ' ')) AS pooled_name, unnest([1, 2, 3, 4]) AS level
    FROM entries e JOIN ledger_categories USING (category_id)
)
SELECT level, type, if(level > 1, pooled_name, NULL) AS category_name,
       if(level > 2, year, NULL) AS year, if(level > 3, month, NULL) AS month,
       sum(amount) AS total_amount, count(*) AS transaction_count, count(DISTINCT user_id) AS user_count
FROM named GROUP BY ALL
