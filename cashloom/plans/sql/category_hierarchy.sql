SELECT above.category_id AS parent_category_id, above.name AS parent_category_name,
       above.type AS parent_category_type, own.category_id AS child_category_id,
       own.name AS child_category_name, own.user_id, username
FROM ledger_categories own
JOIN ledger_users USING (user_id)
LEFT JOIN ledger_categories above ON above.category_id = own.parent_category_id
