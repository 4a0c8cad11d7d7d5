-- uses: final_sessions
SELECT t.id AS token_id, t.session_id, coalesce(s.revoked_at, t.revoked_at) AS revoked_at,
       coalesce(s.revoked_reason, t.revoked_reason) AS revoked_reason, displaced_by AS request_id
FROM refresh_tokens t LEFT JOIN final_sessions s
    ON session_ref = t.session_id AND displaced_by IS NOT NULL AND t.revoked_at IS NULL
