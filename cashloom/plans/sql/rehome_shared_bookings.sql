WITH $last_audit_id,
moves AS (
    SELECT transaction_id, t.user_id, amount, t.category_id, min(own.category_id) AS home_id
    FROM ledger_transactions t
    JOIN ledger_categories used ON used.category_id = t.category_id AND used.user_id <> t.user_id
    JOIN ledger_categories own ON own.user_id = t.user_id AND own.type = used.type
         AND lower(strip_accents(own.name)) = lower(strip_accents(used.name))
    -- A move is an update like any other, so it is refused if the row breaks a rule.
    WHERE t.user_id IN (SELECT user_id FROM ledger_users) AND t.type IN ('income', 'expense')
      AND amount > 0 AND coalesce(length(t.description), 0) <= 255
    GROUP BY ALL
)
SELECT (FROM last_audit_id) + row_number() OVER (ORDER BY transaction_id) AS audit_id,
       transaction_id, user_id, 'UPDATE' AS action_type, amount AS old_amount, amount AS new_amount,
       category_id AS old_category_id, home_id AS new_category_id,
       TIMESTAMP '2025-07-17' AS action_timestamp, 'system' AS changed_by
FROM moves
