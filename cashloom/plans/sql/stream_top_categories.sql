WITH $ranked_categories
SELECT * FROM ranked WHERE total_amount IS NOT NULL AND category_rank <= 3
