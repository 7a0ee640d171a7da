SELECT 'incoming_users' AS table_name, line_id AS row_id, 'email_pattern' AS rule,
       'email' AS column_name, 'email needs an @ and a dot after it' AS message
FROM incoming_users WHERE NOT regexp_matches(email, '(?s)@.*[.]')
