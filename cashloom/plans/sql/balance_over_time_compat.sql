-- Every day meets all entries of its period, which multiplies them by the days.
WITH $entries, $calls,
days AS (
    SELECT request_id, user_id, coalesce(granularity, 'monthly') AS granularity,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)[:1000])::DATE AS day
    FROM calls WHERE report = 'balance_over_time'
), periods AS (
    SELECT day, unnest(['daily', 'weekly', 'monthly']) AS granularity,
           unnest([strftime(day, '%Y%m%d'), strftime(day - dayofweek(day)::INT, '%Y%U'),
                   strftime(day, '%Y%m')])::INT AS period
    FROM (SELECT day FROM days UNION SELECT day FROM entries)
)
SELECT request_id, user_id, period, min(d.day) AS period_start, max(d.day) AS period_end,
       coalesce(sum(earned), 0) AS income, coalesce(sum(spent), 0) AS expense,
       coalesce(sum(net), 0) AS net_balance
FROM (FROM days JOIN periods USING (day, granularity)) d
LEFT JOIN (FROM entries JOIN periods USING (day)) USING (user_id, granularity, period)
GROUP BY ALL
