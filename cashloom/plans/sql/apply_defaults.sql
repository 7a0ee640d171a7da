WITH $judged_transaction_lines
SELECT line_id, user_id, category_id, try_cast(cents AS DECIMAL(12, 2)) AS amount,
       dated AS transaction_date, description, lower(type) AS type,
       received_at AS created_at, received_at AS updated_at
FROM judged_lines
