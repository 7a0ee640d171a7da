WITH RECURSIVE $real_dates, $accepted_categories
SELECT * REPLACE (coalesce(category_id,
                           (SELECT coalesce(max(category_id), 0)
                            FROM (FROM accepted_categories UNION ALL BY NAME FROM ledger_categories))
                           + row_number() OVER (PARTITION BY category_id ORDER BY line_id)) AS category_id)
FROM accepted_categories
