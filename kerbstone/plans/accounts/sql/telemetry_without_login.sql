WITH checked AS (
    SELECT usuario_id, session_id, event_time, NOT EXISTS (
        SELECT 1 FROM auth_sessions s
        WHERE s.user_id = e.usuario_id
          AND event_time * 1000 BETWEEN epoch_us(created_at) AND epoch_us(expires_at)
          AND (revoked_at IS NULL OR epoch_us(revoked_at) > event_time * 1000)) AS bare
    FROM telemetry_events e)
SELECT usuario_id, session_id, usuario_id IN (SELECT id FROM app_users) AS known_user,
       count(*) AS records, count(*) FILTER (bare) AS uncovered,
       min(event_time) FILTER (bare) AS first_uncovered,
       max(event_time) FILTER (bare) AS last_uncovered
FROM checked GROUP BY usuario_id, session_id HAVING bool_or(bare)
