-- uses: attributed_pages
SELECT run_id, session_ordinal, usuario_id, topic, count(*) AS messages,
       min(captured_at) AS first_at, max(captured_at) AS last_at
FROM attributed_pages GROUP BY ALL
