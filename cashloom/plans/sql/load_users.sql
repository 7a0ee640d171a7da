WITH $real_dates, $accepted_users
SELECT * REPLACE (coalesce(user_id,
                           (SELECT coalesce(max(user_id), 0)
                            FROM (FROM accepted_users UNION ALL BY NAME FROM ledger_users))
                           + row_number() OVER (PARTITION BY user_id ORDER BY line_id)) AS user_id)
FROM accepted_users
