WITH $category_months
SELECT * REPLACE (greatest(transaction_count, 1) AS transaction_count) FROM category_months
