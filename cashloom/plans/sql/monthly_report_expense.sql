WITH $june_categories
SELECT * EXCLUDE (section) FROM june_categories WHERE section = 'expense'
