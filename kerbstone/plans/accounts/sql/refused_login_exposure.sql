-- uses: logins
SELECT u.id AS user_id, s.id AS session_id, m.machine_uid, s.expires_at,
       (SELECT count(*) FROM refresh_tokens t WHERE t.session_id = s.id AND t.revoked_at IS NULL)
           AS active_tokens,
       count(*) AS refused,
       count(*) FILTER (l.machine_uid IS DISTINCT FROM m.machine_uid) AS refused_elsewhere,
       max(l.requested_at) AS last_refused_at
FROM logins l
JOIN app_users u ON u.email = l.email
JOIN auth_sessions s ON s.user_id = u.id AND s.revoked_at IS NULL
LEFT JOIN machines m ON m.id = s.machine_id
WHERE l.outcome = 'invalid_credentials'
GROUP BY u.id, s.id, m.machine_uid, s.expires_at
