WITH $june_categories
SELECT * REPLACE (greatest(transaction_count, 1) AS transaction_count)
FROM june_categories WHERE section IN ('income', 'expense')
