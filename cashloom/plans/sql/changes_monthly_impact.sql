WITH RECURSIVE $replayed_changes,
both_tables AS (
    SELECT false AS is_new, * FROM ledger_transactions UNION ALL SELECT true, * FROM changed_transactions
), months AS (
    SELECT user_id, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
           sum(if(type = 'income' AND NOT is_new, amount, 0)) AS income_before,
           sum(if(type = 'income' AND is_new, amount, 0)) AS income_after,
           sum(if(type = 'expense' AND NOT is_new, amount, 0)) AS expense_before,
           sum(if(type = 'expense' AND is_new, amount, 0)) AS expense_after
    FROM both_tables GROUP BY ALL
)
SELECT *, (income_after - expense_after) - (income_before - expense_before) AS net_change
FROM months WHERE income_before <> income_after OR expense_before <> expense_after
