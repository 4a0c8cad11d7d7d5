SELECT t.*, s.expires_at AS session_expires_at, s.revoked_at AS session_revoked_at,
       m.machine_uid AS session_machine
FROM refresh_tokens t
JOIN auth_sessions s ON s.id = t.session_id
JOIN machines m ON m.id = s.machine_id
