SELECT own.user_id, category_id, name AS category_name, own.type AS category_type,
       coalesce(sum(amount), 0) AS total_amount, count(amount) AS transaction_count
FROM ledger_categories own
LEFT JOIN (FROM ledger_transactions WHERE transaction_date::DATE BETWEEN '2025-01-01' AND '2025-06-30')
     USING (category_id)
GROUP BY ALL
