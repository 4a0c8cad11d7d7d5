-- uses: presented
WITH alone AS (
    SELECT *, CASE
        WHEN ill_formed THEN 'invalid_input'
        WHEN id IS NULL OR revoked_at IS NOT NULL OR session_revoked_at IS NOT NULL
            OR requested_at > least(expires_at, session_expires_at) THEN 'invalid_token'
        WHEN machine_uid <> session_machine THEN 'machine_mismatch'
        ELSE 'ok' END AS by_itself
    FROM presented WHERE endpoint = 'refresh')
SELECT *, NOT ill_formed AND n > min(n) FILTER (by_itself = 'ok') OVER (PARTITION BY id) AS spent,
       if(spent, 'invalid_token', by_itself) AS outcome
FROM alone
