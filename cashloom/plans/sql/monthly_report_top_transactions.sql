SELECT e.user_id, transaction_id, amount, e.type, transaction_date, e.description,
       name AS category_name
FROM ledger_transactions e JOIN ledger_categories USING (category_id)
WHERE date_trunc('month', transaction_date) = '2025-06-01'
QUALIFY row_number() OVER (PARTITION BY e.user_id ORDER BY amount DESC, transaction_id) <= 10
