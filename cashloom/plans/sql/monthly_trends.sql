WITH $entries,
spans AS (
    SELECT user_id, unnest(generate_series(min(first_of_month), max(first_of_month),
                                           INTERVAL 1 MONTH))::DATE AS first_of_month
    FROM entries GROUP BY user_id
), months AS (
    SELECT user_id, strftime(first_of_month, '%Y%m')::INT AS period, coalesce(sum(earned), 0) AS income,
           coalesce(sum(spent), 0) AS expense, coalesce(sum(net), 0) AS net_balance
    FROM spans LEFT JOIN entries USING (user_id, first_of_month) GROUP BY ALL
)
SELECT *, sum(net_balance) OVER history AS closing_balance,
       net_balance - lag(net_balance) OVER history AS change_on_month,
       net_balance - lag(net_balance, 12) OVER history AS change_on_year,
       net_balance::DOUBLE / nullif(income, 0)::DOUBLE AS savings_rate
FROM months WINDOW history AS (PARTITION BY user_id ORDER BY period)
