-- Totals per category and month; an unused category has one row without a month.
category_months AS (
    SELECT owner.user_id, username, category_id, name AS category_name, own.type AS category_type,
           year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
           sum(amount) AS total_amount, count(amount) AS transaction_count
    FROM ledger_categories own
    JOIN ledger_users owner ON owner.user_id = own.user_id
    LEFT JOIN ledger_transactions USING (category_id)
    GROUP BY ALL
)
