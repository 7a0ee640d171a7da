SELECT *, row_number() OVER (ORDER BY action_timestamp DESC, audit_id DESC)::INT AS position
FROM transaction_audit_log QUALIFY position <= 10
