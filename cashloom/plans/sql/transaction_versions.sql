SELECT transaction_id, (count(*) FILTER (action_type <> 'DELETE') OVER history)::INT AS version,
       audit_id, user_id, new_amount AS amount, new_category_id AS category_id,
       action_timestamp AS valid_from, lead(action_timestamp) OVER history AS valid_to,
       lead(action_type) OVER history AS ended_by
FROM transaction_audit_log
WINDOW history AS (PARTITION BY transaction_id ORDER BY audit_id)
QUALIFY action_type <> 'DELETE'
