WITH $entries, $june_headers
SELECT *,
       (SELECT count(*) FROM ledger_categories c
        WHERE c.user_id = h.user_id AND type = 'income') AS income_rows,
       (SELECT count(*) FROM ledger_categories c
        WHERE c.user_id = h.user_id AND type = 'expense') AS expense_rows,
       least(10, (SELECT count(*) FROM entries e SEMI JOIN ledger_categories USING (category_id)
                  WHERE e.user_id = h.user_id AND first_of_month = '2025-06-01')) AS top_rows
FROM june_headers h
