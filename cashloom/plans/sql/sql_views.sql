WITH $entries, $ranked_categories,
months AS (SELECT user_id, first_of_month, sum(net) AS net FROM entries GROUP BY ALL)
SELECT user_id, username,
       (SELECT coalesce(sum(net), 0) FROM months m WHERE m.user_id = u.user_id) AS current_balance,
       (SELECT count(*) FROM months m WHERE m.user_id = u.user_id) AS active_months,
       (SELECT max(net) FROM months m WHERE m.user_id = u.user_id) AS best_month_net,
       (SELECT max(total_amount) FROM category_sums s
        WHERE s.user_id = u.user_id AND category_type = 'expense') AS top_expense_amount,
       (SELECT max(total_amount) FROM category_sums s
        WHERE s.user_id = u.user_id AND category_type = 'income') AS top_income_amount,
       (SELECT count(*) FROM category_sums s
        WHERE s.user_id = u.user_id AND total_amount IS NULL) AS unused_categories,
       (SELECT count(*) FROM ledger_categories c
        WHERE c.user_id = u.user_id
          AND parent_category_id IN (SELECT category_id FROM ledger_categories)) AS subcategories
FROM ledger_users u
