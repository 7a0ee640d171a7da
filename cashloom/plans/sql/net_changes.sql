WITH RECURSIVE $replayed_changes,
tallies AS (
    SELECT transaction_id, max(seq) AS last_seq, count(*) AS applied_count FROM logged GROUP BY ALL
)
SELECT transaction_id,
       CASE WHEN old.amount IS NULL THEN 'INSERT' WHEN new.amount IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS op,
       new.* EXCLUDE (transaction_id, created_at, updated_at), last_seq, applied_count
FROM tallies
LEFT JOIN ledger_transactions old USING (transaction_id)
LEFT JOIN changed_transactions new USING (transaction_id)
WHERE (old.user_id, old.category_id, old.amount, old.transaction_date, old.description, old.type)
      IS DISTINCT FROM
      (new.user_id, new.category_id, new.amount, new.transaction_date, new.description, new.type)
