SELECT category_id, sum(amount) AS total_amount, sum(weight)::BIGINT AS transaction_count,
       max(action_timestamp) AS last_change
FROM (SELECT new_category_id AS category_id, new_amount AS amount, 1 AS weight, action_timestamp
      FROM transaction_audit_log
      UNION ALL SELECT old_category_id, -old_amount, -1, action_timestamp FROM transaction_audit_log)
WHERE category_id IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
