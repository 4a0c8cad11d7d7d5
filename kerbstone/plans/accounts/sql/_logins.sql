-- uses: requests
SELECT r.*, CASE
           WHEN NOT contains(r.email, '@') THEN 'invalid_email'
           WHEN coalesce(password_bytes, 0) <= 0 THEN 'password_required'
           WHEN strlen(machine_uid) NOT BETWEEN 1 AND 255 THEN 'invalid_machine'
           WHEN u.id IS NULL THEN 'invalid_credentials'
           ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN u.id END AS user_id
FROM requests r LEFT JOIN app_users u ON u.email = r.email AND u.password_hash = r.password_hash
WHERE endpoint = 'login'
