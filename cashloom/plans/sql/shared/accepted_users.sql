-- The incoming users that pass all rules, typed. Needs real_dates.
sound_users AS (
    SELECT line_id, user_id, username, email, full_name,
           if(registration_date = 'DEFAULT', received_at, registered.moment) AS registration_date,
           login.moment AS last_login, is_active <> 'FALSE' AS is_active
    FROM incoming_users i
    LEFT JOIN real_dates registered ON registered.text = i.registration_date
    LEFT JOIN real_dates login ON login.text = i.last_login
    WHERE length(username) <= 50 AND length(email) <= 100 AND length(full_name) <= 100
      AND regexp_matches(email, '(?s)@.*[.]') AND i.is_active IN ('TRUE', 'FALSE', 'DEFAULT')
      AND (i.registration_date = 'DEFAULT' OR registered.moment IS NOT NULL)
      AND (coalesce(i.last_login, 'DEFAULT') = 'DEFAULT' OR login.moment IS NOT NULL)
), rival_users AS (
    SELECT line_id, user_id, lower(strip_accents(username)) AS username,
           lower(strip_accents(email)) AS email
    FROM (FROM sound_users UNION ALL BY NAME FROM ledger_users)
), accepted_users AS (
    FROM sound_users s
    WHERE NOT EXISTS (FROM rival_users r
                      WHERE coalesce(r.line_id < s.line_id, true)
                        AND (r.user_id = s.user_id OR r.username = lower(strip_accents(s.username))
                             OR r.email = lower(strip_accents(s.email))))
)
