WITH $last_audit_id, marked AS (
    SELECT user_id, if(type = 'income', amount, -amount) AS net,
           transaction_date < '2024-01-01' AS archived,
           (FROM last_audit_id) + row_number() OVER (
               PARTITION BY transaction_date < '2024-01-01' ORDER BY transaction_id) AS audit_id
    FROM ledger_transactions
)
SELECT user_id, count(*) FILTER (archived) AS archived_count,
       coalesce(sum(net) FILTER (archived), 0) AS archived_balance,
       count(*) FILTER (NOT archived) AS remaining_count,
       coalesce(sum(net) FILTER (NOT archived), 0) AS remaining_balance,
       min(audit_id) FILTER (archived) AS first_audit_id,
       max(audit_id) FILTER (archived) AS last_audit_id
FROM ledger_users LEFT JOIN marked USING (user_id)
GROUP BY user_id
