WITH $entries, $half_year, $user_days
SELECT user_id, day AS period, income, expense, net_balance FROM user_days
