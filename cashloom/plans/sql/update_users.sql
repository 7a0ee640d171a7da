WITH $real_dates, named AS (
    SELECT i.* REPLACE (u.user_id AS user_id), d.moment,
           coalesce(length(i.username) <= 50 AND length(i.email) <= 100
                    AND length(i.full_name) <= 100 AND regexp_matches(i.email, '(?s)@.*[.]')
                    AND i.is_active IN ('TRUE', 'FALSE', 'DEFAULT')
                    AND (coalesce(i.last_login, 'DEFAULT') = 'DEFAULT' OR d.moment IS NOT NULL),
                    false) AS sound
    FROM incoming_users i
    JOIN ledger_users u
      ON coalesce(u.user_id = i.user_id,
                  lower(strip_accents(u.username)) = lower(strip_accents(i.username)))
    LEFT JOIN real_dates d ON d.text = i.last_login
    QUALIFY u.user_id = min(u.user_id) OVER (PARTITION BY line_id)
), rivals AS (
    SELECT line_id, user_id, username, email FROM named WHERE sound
    UNION ALL SELECT NULL, user_id, username, email FROM ledger_users
), judged AS (
    SELECT *, sound AND NOT EXISTS (
        FROM rivals r
        WHERE r.user_id <> n.user_id AND coalesce(r.line_id < n.line_id, true)
          AND (lower(strip_accents(r.username)) = lower(strip_accents(n.username))
               OR lower(strip_accents(r.email)) = lower(strip_accents(n.email)))) AS applies
    FROM named n
), latest AS (
    SELECT user_id,
           arg_max(struct_pack(username, email, full_name), line_id) FILTER (applies) AS given,
           arg_max([moment], line_id)
               FILTER (applies AND last_login IS DISTINCT FROM 'DEFAULT') AS login,
           arg_max(is_active = 'TRUE', line_id) FILTER (applies AND is_active <> 'DEFAULT') AS flag,
           count(*) FILTER (applies) AS applied, count(*) FILTER (NOT applies) AS refused
    FROM judged GROUP BY user_id
)
SELECT user_id, coalesce(given.username, username) AS username,
       coalesce(given.email, email) AS email, coalesce(given.full_name, full_name) AS full_name,
       registration_date, if(login IS NULL, last_login, login[1]) AS last_login,
       coalesce(flag, is_active) AS is_active,
       coalesce(applied, 0) AS applied_count, coalesce(refused, 0) AS refused_count
FROM ledger_users LEFT JOIN latest USING (user_id)
