WITH $entries
SELECT user_id, username, full_name, sum(net) AS current_balance,
       sum(amount) FILTER (type = 'income') AS lifetime_income,
       sum(amount) FILTER (type = 'expense') AS lifetime_expense
FROM ledger_users JOIN entries USING (user_id)
GROUP BY ALL
