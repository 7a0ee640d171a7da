WITH $entries, $calls,
days AS (
    SELECT request_id, user_id, granularity,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM calls WHERE report = 'balance_over_time' AND granularity IN ('daily', 'weekly', 'monthly')
)
SELECT request_id, user_id, granularity,
       CASE granularity WHEN 'daily' THEN strftime(day, '%Y%m%d')
                        WHEN 'weekly' THEN strftime(day - dayofweek(day)::INT, '%Y%U')
                        ELSE strftime(day, '%Y%m') END::INT AS period,
       min(day) AS period_start, max(day) AS period_end, coalesce(sum(earned), 0) AS income,
       coalesce(sum(spent), 0) AS expense, coalesce(sum(net), 0) AS net_balance
FROM days LEFT JOIN entries USING (user_id, day)
GROUP BY ALL
