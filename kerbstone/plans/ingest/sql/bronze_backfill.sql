-- uses: bronze, registered
SELECT topic, usuario_id, session_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       bronze_table, count(*) AS records,
       list_sort(list(DISTINCT coalesce(schema_version, 0))) AS schema_versions
FROM bronze LEFT JOIN registered USING (schema_id) GROUP BY ALL
