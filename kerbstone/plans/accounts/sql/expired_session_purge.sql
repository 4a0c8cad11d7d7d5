WITH expired AS (
    SELECT * FROM auth_sessions WHERE expires_at < TIMESTAMPTZ '2025-01-08 00:00:00+00')
SELECT 'auth_sessions' AS table_name, id, user_id, 'expired' AS cause FROM expired
UNION ALL
SELECT 'refresh_tokens', id, user_id, CASE
    WHEN session_id IN (SELECT id FROM expired) THEN 'session_deleted'
    WHEN session_id NOT IN (SELECT id FROM auth_sessions) THEN 'session_missing'
    WHEN user_id NOT IN (SELECT id FROM app_users) THEN 'user_missing' END AS cause
FROM refresh_tokens WHERE cause IS NOT NULL
