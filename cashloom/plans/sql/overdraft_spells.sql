WITH $entries,
closings AS (
    SELECT user_id, day, sum(sum(net)) OVER (PARTITION BY user_id ORDER BY day) AS balance
    FROM entries GROUP BY user_id, day
), starts AS (
    SELECT user_id, day AS start_date FROM closings
    QUALIFY balance < 0 AND lag(balance, 1, 0) OVER (PARTITION BY user_id ORDER BY day) >= 0
), spells AS (
    SELECT *, (SELECT min(day) - 1 FROM closings c
               WHERE c.user_id = starts.user_id AND day > start_date AND balance >= 0) AS end_date
    FROM starts
)
SELECT user_id, start_date, end_date, (end_date - start_date + 1)::INT AS days,
       min(balance) AS lowest_balance, first(day ORDER BY balance, day) AS lowest_date
FROM spells JOIN closings USING (user_id)
WHERE day BETWEEN start_date AND coalesce(end_date, day)
GROUP BY ALL
