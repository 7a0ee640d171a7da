-- The highest id in the audit log, 0 if it is empty.
last_audit_id AS (
    SELECT coalesce(max(audit_id), 0) FROM transaction_audit_log
)
