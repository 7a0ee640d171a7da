SELECT * FROM ledger_categories
WHERE user_id IN (SELECT user_id FROM report_requests WHERE report = 'user_categories')
