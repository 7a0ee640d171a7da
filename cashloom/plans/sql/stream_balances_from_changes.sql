WITH RECURSIVE $replayed_changes
SELECT user_id,
       (SELECT coalesce(sum(if(type = 'income', amount, -amount)), 0) FROM ledger_transactions e
        WHERE e.user_id = u.user_id) AS opening_balance,
       (SELECT coalesce(sum(if(type = 'income', amount, -amount)), 0) FROM changed_transactions e
        WHERE e.user_id = u.user_id) AS current_balance,
       (SELECT count(*) FROM changed_transactions e WHERE e.user_id = u.user_id) AS transaction_count
FROM ledger_users u
