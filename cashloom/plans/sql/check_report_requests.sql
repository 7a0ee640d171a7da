WITH judged AS (
    SELECT DISTINCT request_id, report,
           CASE WHEN report NOT IN ('monthly_report', 'category_totals', 'balance_over_time',
                                    'user_categories', 'user_transactions')
                  OR report = 'category_totals' AND lower(type) NOT IN ('income', 'expense', 'both')
                  OR report = 'balance_over_time'
                     AND lower(granularity) NOT IN ('daily', 'weekly', 'monthly')
                THEN 'Invalid choice'
                WHEN username IS NULL THEN 'User does not exist'
                WHEN report = 'monthly_report' AND (report_year IS NULL OR report_month IS NULL)
                  OR report = 'category_totals' AND (end_date - start_date IS NULL OR type IS NULL)
                  OR report = 'balance_over_time'
                     AND (end_date - start_date IS NULL OR granularity IS NULL)
                THEN 'Missing argument'
                WHEN report IN ('category_totals', 'balance_over_time') AND start_date > end_date
                THEN 'Start date must be before end date' END AS error
    FROM report_requests LEFT JOIN ledger_users USING (user_id)
)
SELECT request_id, report, error IS NULL AS accepted, error FROM judged
