SELECT 'user' AS target, user_id AS target_id
FROM (SELECT user_id FROM delete_requests INTERSECT SELECT user_id FROM ledger_users
      EXCEPT SELECT user_id FROM ledger_categories
      EXCEPT SELECT user_id FROM ledger_transactions
      EXCEPT SELECT user_id FROM transaction_audit_log)
UNION ALL
SELECT 'category', category_id
FROM (SELECT category_id FROM delete_requests INTERSECT SELECT category_id FROM ledger_categories
      EXCEPT SELECT parent_category_id FROM ledger_categories
      EXCEPT SELECT category_id FROM ledger_transactions)
