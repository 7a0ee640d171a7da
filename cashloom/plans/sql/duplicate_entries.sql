SELECT min(transaction_id) AS first_transaction_id, max(transaction_id) AS last_transaction_id,
       user_id, category_id, type, amount, transaction_date::DATE AS transaction_day,
       count(*) AS entry_count, sum(amount) - amount AS excess_amount
FROM ledger_transactions
GROUP BY user_id, category_id, type, amount, transaction_day, lower(trim(coalesce(description, ''), ' '))
HAVING count(*) > 1
