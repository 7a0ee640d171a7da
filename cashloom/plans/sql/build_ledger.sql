WITH accepted AS (
    SELECT count(*) AS n
    FROM ledger_transactions
    SEMI JOIN ledger_users USING (user_id) SEMI JOIN ledger_categories USING (category_id, type)
    WHERE amount > 0
)
FROM (VALUES ('Users', (SELECT count(*) FROM ledger_users), 0),
             ('Categories', (SELECT count(*) FROM ledger_categories), 0),
             ('Transactions', (FROM accepted), (SELECT count(*) FROM ledger_transactions) - (FROM accepted)),
             ('Audit Log', (FROM accepted), 0)
     ) AS counts(table_name, record_count, rejected_count)
