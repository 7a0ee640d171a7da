-- Transactions with their amount under each sign, and their calendar position.
entries AS (
    SELECT *,
           if(type = 'income', amount, 0) AS earned,
           if(type = 'expense', amount, 0) AS spent,
           if(type = 'income', amount, -amount) AS net,
           transaction_date::DATE AS day,
           date_trunc('month', transaction_date)::DATE AS first_of_month,
           year(transaction_date)::INT AS year,
           month(transaction_date)::INT AS month
    FROM ledger_transactions
)
