-- Every user's figures for every day of the calendar. Needs entries and half_year.
user_days AS (
    SELECT user_id, day, sunday, calendar.first_of_month, coalesce(sum(earned), 0) AS income,
           coalesce(sum(spent), 0) AS expense, coalesce(sum(net), 0) AS net_balance
    FROM (SELECT user_id, unnest((SELECT list(day) FROM calendar)) AS day FROM ledger_users)
    JOIN calendar USING (day)
    LEFT JOIN entries USING (user_id, day)
    GROUP BY ALL
)
