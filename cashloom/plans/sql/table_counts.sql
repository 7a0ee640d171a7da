FROM (VALUES ('Users', (SELECT count(*) FROM ledger_users)),
             ('Categories', (SELECT count(*) FROM ledger_categories)),
             ('Transactions', (SELECT count(*) FROM ledger_transactions)),
             ('Audit Log', (SELECT count(*) FROM transaction_audit_log))
     ) AS counts(table_name, record_count)
