-- uses: window_files, windowed_events
WITH files AS (
    SELECT *, coalesce(
        json_type(doc, ['$.topic', '$.usuario_id', '$.session_id', '$.records'])
            = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'ARRAY']
        AND try_cast(doc ->> 'start' AS TIMESTAMPTZ) IS NOT NULL
        AND try_cast(doc ->> 'end' AS TIMESTAMPTZ) IS NOT NULL
        AND coalesce(json_type(doc, '$.schema_versions'), 'NULL') IN ('ARRAY', 'NULL')
        AND list_has_all(['BIGINT', 'UBIGINT'], json_type(doc, '$.schema_versions[*]'))
        AND items = list_filter(items, lambda r: json_type(r) = 'OBJECT'
            AND list_has_all(['VARCHAR', 'NULL'], json_type(
                r, ['$.event_id', '$.session_id', '$.usuario_id', '$.username', '$.source']))
            AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'],
                             json_type(r, ['$.event_time', '$.ingestion_time']))
            AND coalesce(json_type(r, '$.payload'), 'NULL') IN ('OBJECT', 'NULL')),
        false) AS readable
    FROM window_files WHERE ends_with(file_name, '.wal')),
records AS (
    SELECT file_id, file_name, n, doc ->> 'topic' AS topic, doc ->> 'usuario_id' AS usuario_id,
           doc ->> 'session_id' AS session_id, coalesce(item ->> 'event_id', '') AS event_id,
           coalesce((item ->> 'event_time')::BIGINT, 0) AS event_time
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS n
          FROM files WHERE readable)),
fresh AS (
    SELECT file_id FROM records
    ANTI JOIN windowed_events USING (topic, usuario_id, session_id, event_id, event_time)
    QUALIFY row_number() OVER (PARTITION BY topic, usuario_id, session_id, event_id, event_time
                               ORDER BY file_name, file_id, n) = 1)
SELECT file_id, file_name,
       CASE WHEN NOT readable THEN 'corrupt' WHEN len(items) = 0 THEN 'empty' ELSE 'replayed' END
           AS status,
       coalesce(added, 0) AS appended, if(readable, len(items), 0) - appended AS skipped
FROM files LEFT JOIN (SELECT file_id, count(*) AS added FROM fresh GROUP BY ALL) USING (file_id)
