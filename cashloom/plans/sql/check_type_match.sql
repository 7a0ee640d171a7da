SELECT table_name, row_id, 'type_match' AS rule, 'type' AS column_name,
       'Transaction type must match category type' AS message
FROM (SELECT 'incoming_transactions' AS table_name, line_id AS row_id, category_id, type
      FROM incoming_transactions
      UNION ALL
      SELECT 'ledger_transactions', transaction_id, category_id, type FROM ledger_transactions) e
JOIN ledger_categories own USING (category_id)
WHERE lower(e.type) <> own.type
