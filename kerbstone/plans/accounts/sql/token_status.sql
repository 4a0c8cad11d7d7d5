-- uses: token_records
SELECT id AS token_id, session_id, user_id, session_machine AS machine_uid, CASE
           WHEN revoked_at IS NOT NULL THEN 'token_revoked'
           WHEN expires_at < TIMESTAMPTZ '2025-01-08 00:00:00+00' THEN 'token_expired'
           WHEN session_revoked_at IS NOT NULL THEN 'session_revoked'
           WHEN session_expires_at < TIMESTAMPTZ '2025-01-08 00:00:00+00' THEN 'session_expired'
           ELSE 'usable' END AS status,
       CASE WHEN status = 'usable' THEN least(expires_at, session_expires_at) END AS usable_until
FROM token_records
