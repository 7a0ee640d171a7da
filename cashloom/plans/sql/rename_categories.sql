WITH renames(old_name, old_type, new_name, new_type) AS (
    VALUES ('takeaway', 'expense', 'Cafe', 'expense'), ('fuel', 'expense', 'Motoring', 'expense'),
           ('parking', 'expense', 'Motoring', 'expense'), ('sundry', 'income', 'Sundry', 'expense')
), ruled AS (
    FROM ledger_categories
    LEFT JOIN renames ON old_name = lower(strip_accents(name)) AND old_type = type
), judged AS (
    SELECT *, CASE WHEN new_name IS NULL THEN 'unmatched'
                   WHEN EXISTS (
                       FROM ruled o
                       WHERE o.user_id = c.user_id AND o.category_id <> c.category_id
                         AND (lower(strip_accents(o.name)) = lower(c.new_name) AND o.type = c.new_type
                              OR o.category_id < c.category_id AND o.new_name = c.new_name
                                 AND o.new_type = c.new_type)) THEN 'refused'
                   ELSE 'changed' END AS outcome
    FROM ruled c
), afterwards AS (
    SELECT category_id, user_id, if(outcome = 'changed', new_name, name) AS name, description,
           if(outcome = 'changed', new_type, type) AS type, parent_category_id, created_at,
           is_active, outcome
    FROM judged
)
SELECT *, (SELECT count(*) FROM ledger_transactions t
           WHERE t.category_id = c.category_id AND t.type <> c.type) AS mismatched_transactions
FROM afterwards c
