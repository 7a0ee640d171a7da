WITH totals AS (
    SELECT c.user_id, c.type, sum(amount) AS amount
    FROM ledger_categories c LEFT JOIN ledger_transactions t USING (category_id)
    GROUP BY c.user_id, c.type, category_id
    QUALIFY rank() OVER (PARTITION BY c.user_id, c.type ORDER BY sum(t.amount) DESC NULLS LAST) <= 3
), exported AS (
    SELECT user_id, unnest(['categories', 'category_hierarchy']) AS part, NULL AS amount
    FROM ledger_categories
    UNION ALL SELECT user_id, 'transactions', amount FROM ledger_transactions
    UNION ALL
    SELECT user_id, 'monthly_summary', sum(if(type = 'income', amount, -amount))
    FROM ledger_users LEFT JOIN ledger_transactions USING (user_id)
    GROUP BY user_id, date_trunc('month', transaction_date)
    UNION ALL SELECT user_id, 'top_' || type || '_categories', amount FROM totals
), wanted AS (
    SELECT user_id, unnest(['categories', 'category_hierarchy', 'transactions', 'monthly_summary',
                            'top_expense_categories', 'top_income_categories']) AS part
    FROM ledger_users SEMI JOIN report_requests USING (user_id)
)
SELECT user_id, part, count(exported.part) AS row_count, coalesce(sum(amount), 0) AS total_amount
FROM wanted LEFT JOIN exported USING (user_id, part)
GROUP BY ALL
