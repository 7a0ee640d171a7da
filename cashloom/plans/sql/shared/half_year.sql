-- The days of the first half of 2025, with the Sunday and the first of the month before each.
calendar AS (
    SELECT day, day - dayofweek(day)::INT AS sunday, date_trunc('month', day)::DATE AS first_of_month
    FROM (SELECT DATE '2025-01-01' + n::INT AS day FROM range(181) AS days(n))
)
