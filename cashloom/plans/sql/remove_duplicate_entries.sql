WITH $last_audit_id,
repeats AS (
    FROM ledger_transactions
    QUALIFY row_number() OVER (PARTITION BY user_id, category_id, type, amount,
                                            transaction_date::DATE,
                                            lower(trim(coalesce(description, ''), ' '))
                               ORDER BY transaction_id) > 1
)
SELECT (FROM last_audit_id) + row_number() OVER (ORDER BY transaction_id) AS audit_id,
       transaction_id, user_id, 'DELETE' AS action_type,
       amount AS old_amount, NULL::DECIMAL(12, 2) AS new_amount,
       category_id AS old_category_id, NULL::BIGINT AS new_category_id,
       TIMESTAMP '2025-07-17' AS action_timestamp, 'system' AS changed_by
FROM repeats
