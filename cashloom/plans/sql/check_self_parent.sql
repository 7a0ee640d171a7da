SELECT table_name, row_id, 'self_parent' AS rule, 'parent_category_id' AS column_name,
       'A category cannot be its own parent' AS message
FROM (SELECT 'ledger_categories' AS table_name, category_id AS row_id, category_id, parent_category_id
      FROM ledger_categories
      UNION SELECT 'incoming_categories', line_id, category_id, parent_category_id FROM incoming_categories
      UNION SELECT 'category_changes', seq, category_id, parent_category_id FROM category_changes)
WHERE category_id = parent_category_id
