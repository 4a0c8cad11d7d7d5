-- uses: bronze
SELECT usuario_id, session_id, bronze_table, display_name, count(*) AS records,
       count(DISTINCT event_id) AS events, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM bronze JOIN app_users ON usuario_id = app_users.id
WHERE usuario_id IN (SELECT user_id FROM auth_sessions WHERE created_at::DATE = '2025-01-07')
GROUP BY ALL
