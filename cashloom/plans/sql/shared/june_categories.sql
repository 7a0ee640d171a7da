-- Every category with its June 2025 transactions of the same type.
june_categories AS (
    SELECT own.user_id, type AS section, category_id, name AS category_name,
           coalesce(sum(amount), 0) AS total_amount, count(amount) AS transaction_count
    FROM ledger_categories own
    LEFT JOIN (FROM ledger_transactions WHERE date_trunc('month', transaction_date) = '2025-06-01')
         USING (category_id, type)
    GROUP BY ALL
)
