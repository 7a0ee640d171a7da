WITH $entries, $half_year, $user_days
SELECT user_id, strftime(day, '%Y%m')::INT AS period, min(day) AS month_start, max(day) AS month_end,
       sum(income) AS income, sum(expense) AS expense, sum(net_balance) AS net_balance
FROM user_days GROUP BY ALL
