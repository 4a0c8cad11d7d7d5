-- uses: sized_pages, attributed_pages, latest_schemas
WITH fates AS (
    SELECT p.run_id, date_trunc('hour', p.captured_at) AS hour_start, CASE
        WHEN got_bytes IS DISTINCT FROM want_bytes THEN 'invalid'
        WHEN usuario_id IS NULL THEN 'no_identity'
        WHEN schema_id BETWEEN 1 AND 4294967295 THEN 'landed'
        ELSE 'dead_lettered' END AS fate
    FROM sized_pages p LEFT JOIN attributed_pages USING (capture_id)
    LEFT JOIN latest_schemas USING (topic))
SELECT run_id, hour_start, count(*) AS captured, count(*) FILTER (fate = 'invalid') AS invalid,
       count(*) FILTER (fate = 'no_identity') AS no_identity,
       count(*) FILTER (fate = 'dead_lettered') AS dead_lettered,
       count(*) FILTER (fate = 'landed') AS landed
FROM fates GROUP BY ALL
