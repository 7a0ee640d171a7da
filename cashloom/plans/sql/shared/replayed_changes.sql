-- The change feed replayed one step at a time. Needs WITH RECURSIVE.
feed AS (
    SELECT DISTINCT * REPLACE (upper(op) AS op, lower(type) AS type) FROM transaction_changes
), steps AS MATERIALIZED (
    SELECT f.seq, f.op, f.transaction_id, f.changed_at, f.changed_by,
           struct_pack(f.user_id, f.category_id, f.amount, f.transaction_date, f.description,
                       f.type) AS written,
           row_number() OVER (PARTITION BY f.transaction_id ORDER BY f.seq) AS step,
           CASE WHEN op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown_op'
                WHEN op = 'DELETE' THEN NULL
                WHEN f.user_id IS NULL OR f.category_id IS NULL OR f.amount IS NULL
                     OR f.transaction_date IS NULL OR f.type IS NULL THEN 'null_value'
                WHEN length(f.description) > 255 THEN 'too_long'
                WHEN f.type NOT IN ('income', 'expense') THEN 'bad_type'
                WHEN f.amount <= 0 THEN 'not_positive'
                WHEN u.user_id IS NULL THEN 'unknown_user'
                WHEN c.category_id IS NULL THEN 'unknown_category'
                WHEN op = 'INSERT' AND f.type <> c.type THEN 'type_mismatch' END AS fault
    FROM feed f
    LEFT JOIN ledger_users u ON u.user_id = f.user_id
    LEFT JOIN ledger_categories c ON c.category_id = f.category_id
), states AS (
    SELECT transaction_id, 0::BIGINT AS step, NULL::VARCHAR AS outcome,
           t.amount IS NOT NULL AS present,
           struct_pack(user_id, category_id, amount, transaction_date, description, type) AS held,
           created_at, updated_at
    FROM ledger_transactions t
    FULL JOIN (SELECT DISTINCT transaction_id FROM feed) USING (transaction_id)
    UNION ALL
    SELECT transaction_id, step, verdict,
           if(verdict = 'applied', op <> 'DELETE', present),
           if(verdict = 'applied', written, held),
           if(verdict = 'applied' AND op = 'INSERT', changed_at, created_at),
           if(verdict = 'applied' AND (op = 'INSERT' OR written IS DISTINCT FROM held),
              changed_at, updated_at)
    FROM (SELECT n.*, s.present, s.held, s.created_at, s.updated_at,
                 CASE WHEN fault IS NOT NULL THEN fault
                      WHEN op = 'INSERT' AND present THEN 'duplicate_id'
                      WHEN op <> 'INSERT' AND NOT present THEN 'no_such_row'
                      ELSE 'applied' END AS verdict
          FROM states s
          JOIN steps n ON n.transaction_id = s.transaction_id AND n.step = s.step + 1)
), logged AS (
    SELECT n.seq, n.transaction_id,
           if(op = 'DELETE', old.held.user_id, written.user_id) AS user_id,
           op AS action_type,
           if(op = 'INSERT', NULL, old.held.amount) AS old_amount,
           if(op = 'DELETE', NULL, written.amount) AS new_amount,
           if(op = 'INSERT', NULL, old.held.category_id) AS old_category_id,
           if(op = 'DELETE', NULL, written.category_id) AS new_category_id,
           changed_at AS action_timestamp, changed_by
    FROM steps n
    JOIN states new ON new.transaction_id = n.transaction_id AND new.step = n.step
    JOIN states old ON old.transaction_id = n.transaction_id AND old.step = n.step - 1
    WHERE new.outcome = 'applied'
), changed_transactions AS (
    SELECT transaction_id, held.*, created_at, updated_at
    FROM states
    QUALIFY step = max(step) OVER (PARTITION BY transaction_id) AND present
)
