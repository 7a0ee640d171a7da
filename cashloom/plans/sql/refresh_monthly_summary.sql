WITH $entries
SELECT user_id, year, month,
       sum(earned) AS total_income, sum(spent) AS total_expense, sum(net) AS net_balance,
       count(DISTINCT category_id) FILTER (type = 'income') AS income_categories_count,
       count(DISTINCT category_id) FILTER (type = 'expense') AS expense_categories_count,
       CASE WHEN min(created_at) >= '2025-06-01' THEN 'inserted'
            WHEN max(created_at) >= '2025-06-01' THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM entries
GROUP BY ALL
