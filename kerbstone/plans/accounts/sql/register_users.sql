-- uses: requests
WITH checked AS (
    SELECT *, CASE
        WHEN NOT contains(email, '@') THEN 'invalid_email'
        WHEN strlen(display_name) NOT BETWEEN 1 AND 120 THEN 'invalid_display_name'
        WHEN coalesce(password_bytes, 0) < 8 OR password_hash IS NULL THEN 'invalid_password'
        END AS problem
    FROM requests WHERE endpoint = 'register')
SELECT request_id, email, display_name, CASE
    WHEN problem IS NOT NULL THEN problem
    WHEN email IN (SELECT email FROM app_users)
        OR n > min(n) FILTER (problem IS NULL) OVER (PARTITION BY email) THEN 'already_exists'
    ELSE 'created' END AS outcome
FROM checked
