WITH firsts AS (
    SELECT DISTINCT request_id, transaction_id, requested_at, requested_by FROM delete_requests
    QUALIFY request_id = min(request_id) OVER (PARTITION BY transaction_id)
)
SELECT (SELECT coalesce(max(audit_id), 0) FROM transaction_audit_log)
       + row_number() OVER (ORDER BY request_id) AS audit_id,
       transaction_id, user_id, 'DELETE' AS action_type, amount AS old_amount,
       NULL::DECIMAL(12, 2) AS new_amount, category_id AS old_category_id,
       NULL::BIGINT AS new_category_id, requested_at AS action_timestamp, requested_by AS changed_by
FROM ledger_transactions JOIN firsts USING (transaction_id)
