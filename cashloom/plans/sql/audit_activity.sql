SELECT changed_by, year(action_timestamp)::INT AS year, month(action_timestamp)::INT AS month,
       count(*) FILTER (action_type = 'INSERT') AS inserts,
       count(*) FILTER (action_type = 'UPDATE') AS updates,
       count(*) FILTER (action_type = 'DELETE') AS deletes,
       count(DISTINCT user_id) AS users_touched,
       count(*) FILTER (action_type = 'UPDATE' AND old_amount IS DISTINCT FROM new_amount) AS amount_changes,
       count(*) FILTER (action_type = 'UPDATE'
                        AND old_category_id IS DISTINCT FROM new_category_id) AS category_moves,
       coalesce(sum(abs(new_amount - old_amount)) FILTER (action_type = 'UPDATE'), 0) AS amount_shifted,
       coalesce(sum(old_amount) FILTER (action_type = 'DELETE'), 0) AS amount_deleted
FROM transaction_audit_log GROUP BY ALL
