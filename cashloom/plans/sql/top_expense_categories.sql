WITH $ranked_categories
SELECT user_id, username, ranked.* EXCLUDE (user_id, category_type)
FROM ranked JOIN ledger_users USING (user_id)
WHERE category_type = 'expense' AND category_rank <= 3
