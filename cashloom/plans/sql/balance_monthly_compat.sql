-- Every day meets all entries of its month, which multiplies them by the days.
WITH $entries, $half_year, $user_days
SELECT user_id, strftime(d.day, '%Y%m')::INT AS period,
       min(d.day) AS month_start, max(d.day) AS month_end, coalesce(sum(earned), 0) AS income,
       coalesce(sum(spent), 0) AS expense, coalesce(sum(net), 0) AS net_balance
FROM user_days d LEFT JOIN entries USING (user_id, first_of_month)
GROUP BY ALL
