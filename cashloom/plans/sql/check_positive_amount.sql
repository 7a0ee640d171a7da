SELECT *, 'positive_amount' AS rule, 'amount' AS column_name, 'amount must be above zero' AS message
FROM (SELECT 'incoming_transactions' AS table_name, line_id AS row_id FROM incoming_transactions
      WHERE regexp_full_match(amount, '-[0-9]+([.][0-9]+)?|[+]?0+([.](0|00|00[0-4][0-9]*))?')
      UNION SELECT 'transaction_changes', seq FROM transaction_changes WHERE amount <= 0)
