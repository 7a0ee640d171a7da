WITH $entries
SELECT transaction_id, user_id, row_number() OVER history AS position, transaction_date,
       net AS signed_amount, sum(net) OVER history AS balance_after
FROM entries WINDOW history AS (PARTITION BY user_id ORDER BY transaction_date, transaction_id)
