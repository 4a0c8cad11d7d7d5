-- uses: accepted
WITH sessions AS (
    SELECT s.id AS session_ref, user_id, machine_uid, s.created_at, expires_at, revoked_at,
           revoked_reason, 0 AS n
    FROM auth_sessions s LEFT JOIN machines m ON m.id = machine_id
    UNION ALL
    SELECT 'login:' || request_id, user_id, machine_uid, requested_at,
           requested_at + INTERVAL 720 HOUR, NULL, NULL, n
    FROM accepted)
SELECT s.session_ref, s.user_id, s.machine_uid, s.created_at, s.expires_at,
       coalesce(l.requested_at, s.revoked_at) AS revoked_at,
       CASE WHEN l.n IS NULL THEN s.revoked_reason
            WHEN l.user_id = s.user_id THEN 'user logged in from another machine'
            ELSE 'machine assigned to another user' END AS revoked_reason,
       l.request_id AS displaced_by
FROM sessions s LEFT JOIN accepted l ON s.revoked_at IS NULL AND l.n > s.n
    AND (l.user_id = s.user_id OR l.machine_uid = s.machine_uid)
QUALIFY row_number() OVER (PARTITION BY s.session_ref ORDER BY l.n) = 1
