WITH RECURSIVE $ancestors, $entries
SELECT own.category_id, own.user_id, count(DISTINCT a.category_id) AS subtree_size,
       coalesce(sum(amount) FILTER (distance = 0), 0) AS own_amount,
       coalesce(sum(earned), 0) AS subtree_income, coalesce(sum(spent), 0) AS subtree_expense,
       count(amount) AS subtree_transactions
FROM ledger_categories own
JOIN ancestors a ON a.ancestor_id = own.category_id
LEFT JOIN entries e ON e.category_id = a.category_id AND year = 2025 AND month <= 6
GROUP BY ALL
