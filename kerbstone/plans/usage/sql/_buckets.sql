-- uses: windowed_events
WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT topic, usuario_id, session_id, record_id, schema_version, start_ms,
           epoch_us(received_at) AS received,
           row_number() OVER (PARTITION BY topic, usuario_id, session_id
                              ORDER BY received_at, record_id) AS n
    FROM windowed_events),
walk AS (
    SELECT *, record_id AS opener, start_ms AS bucket_ms FROM arrivals WHERE n = 1
    UNION ALL
    SELECT a.*, if(a.received < (w.bucket_ms + 300000) * 1000, w.opener, a.record_id),
           if(a.received < (w.bucket_ms + 300000) * 1000, w.bucket_ms, a.start_ms)
    FROM walk w JOIN arrivals a ON a.topic = w.topic AND a.usuario_id = w.usuario_id
        AND a.session_id = w.session_id AND a.n = w.n + 1)
SELECT opener AS first_record_id, topic, usuario_id, session_id,
       epoch_ms(bucket_ms) AS window_start, epoch_ms(bucket_ms + 300000) AS window_end,
       count(*) AS records, count(*) FILTER (start_ms <> bucket_ms) AS misplaced,
       list_sort(list(DISTINCT schema_version)) AS schema_versions
FROM walk GROUP BY ALL
