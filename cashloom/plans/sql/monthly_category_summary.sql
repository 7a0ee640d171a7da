WITH $category_months
SELECT * FROM category_months
