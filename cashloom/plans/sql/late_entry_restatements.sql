WITH $entries,
marked AS (SELECT *, date_trunc('month', created_at) > first_of_month AS late FROM entries)
SELECT user_id, year, month, count(*) FILTER (late) AS late_count,
       (max(created_at::DATE - last_day(day)) FILTER (late))::INT AS max_days_late,
       sum(if(late, 0, net)) AS net_at_close, sum(if(late, net, 0)) AS late_net, sum(net) AS net_now
FROM marked GROUP BY ALL HAVING bool_or(late)
