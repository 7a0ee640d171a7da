WITH RECURSIVE $replayed_changes
SELECT seq,
       (SELECT coalesce(max(audit_id), 0) FROM transaction_audit_log)
       + row_number() OVER (ORDER BY seq) AS audit_id,
       * EXCLUDE (seq)
FROM logged
