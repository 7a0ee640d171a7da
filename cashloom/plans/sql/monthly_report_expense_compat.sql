WITH $june_categories
SELECT * EXCLUDE (section) REPLACE (greatest(transaction_count, 1) AS transaction_count)
FROM june_categories WHERE section = 'expense'
