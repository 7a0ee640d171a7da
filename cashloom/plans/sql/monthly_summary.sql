WITH $entries
SELECT user_id, username, year, month,
       coalesce(sum(earned), 0) AS total_income, coalesce(sum(spent), 0) AS total_expense,
       sum(net) AS net_balance,
       count(DISTINCT category_id) FILTER (type = 'income') AS income_categories_count,
       count(DISTINCT category_id) FILTER (type = 'expense') AS expense_categories_count
FROM ledger_users LEFT JOIN entries USING (user_id)
GROUP BY ALL
