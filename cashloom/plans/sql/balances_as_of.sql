WITH latest AS (
    FROM transaction_audit_log WHERE action_timestamp < '2025-01-01'
    QUALIFY audit_id = max(audit_id) OVER (PARTITION BY transaction_id)
), existing AS (
    SELECT latest.user_id, new_amount AS amount, type
    FROM latest JOIN ledger_categories ON category_id = new_category_id
    WHERE action_type <> 'DELETE' AND new_amount IS NOT NULL
)
SELECT user_id, count(amount) AS transaction_count, sum(if(type = 'income', amount, 0)) AS income,
       sum(if(type = 'expense', amount, 0)) AS expense, income - expense AS balance
FROM ledger_users LEFT JOIN existing USING (user_id)
GROUP BY user_id
