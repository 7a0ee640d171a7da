WITH $entries
SELECT user_id, username, year, month,
       sum(earned) AS total_income, sum(spent) AS total_expense, sum(net) AS net_balance,
       count(DISTINCT category_id) FILTER (type = 'income') AS income_categories_count,
       count(DISTINCT category_id) FILTER (type = 'expense') AS expense_categories_count
FROM ledger_users JOIN entries USING (user_id)
GROUP BY ALL
