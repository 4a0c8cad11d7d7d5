-- uses: readings
SELECT file_id, run_id, CASE
           WHEN NOT is_readable THEN 'malformed'
           WHEN active_id = '' THEN 'no_active_user'
           WHEN active IS NULL THEN 'not_in_cache'
           ELSE 'ok' END AS status,
       if(status IN ('not_in_cache', 'ok'), active_id, NULL) AS active_user_id,
       if(status = 'ok', active.email, NULL) AS email,
       if(status = 'ok', active.display_name, NULL) AS display_name,
       if(is_readable, len(users), NULL)::INT AS cached_users
FROM readings
