-- Every day meets all entries of its week, which multiplies them by the days.
WITH $entries, $half_year, $user_days
SELECT d.user_id, strftime(sunday, '%Y%U')::INT AS period,
       min(d.day) AS week_start, max(d.day) AS week_end, coalesce(sum(earned), 0) AS income,
       coalesce(sum(spent), 0) AS expense, coalesce(sum(net), 0) AS net_balance
FROM user_days d
LEFT JOIN entries e ON e.user_id = d.user_id AND e.day BETWEEN sunday AND sunday + 6
GROUP BY ALL
