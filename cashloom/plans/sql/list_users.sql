SELECT user_id, username, email, full_name, registration_date, last_login, is_active FROM ledger_users
