WITH $entries, $half_year, $user_days
SELECT user_id, strftime(sunday, '%Y%U')::INT AS period, min(day) AS week_start, max(day) AS week_end,
       sum(income) AS income, sum(expense) AS expense, sum(net_balance) AS net_balance
FROM user_days GROUP BY ALL
