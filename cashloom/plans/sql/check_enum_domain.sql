SELECT table_name, row_id, 'enum_domain' AS rule, 'type' AS column_name,
       'type must be income or expense' AS message
FROM (SELECT 'incoming_categories' AS table_name, line_id AS row_id, type FROM incoming_categories
      UNION SELECT 'incoming_transactions', line_id, type FROM incoming_transactions
      UNION SELECT 'transaction_changes', seq, type FROM transaction_changes)
WHERE lower(type) NOT IN ('income', 'expense')
UNION
SELECT 'transaction_changes', seq, 'enum_domain', 'op', 'op must be INSERT, UPDATE or DELETE'
FROM transaction_changes WHERE upper(op) NOT IN ('INSERT', 'UPDATE', 'DELETE')
