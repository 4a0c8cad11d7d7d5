-- uses: polls
SELECT DISTINCT topic, partition_no, msg_offset, broker_ts, msg_key, schema_id,
       coalesce(body ->> 'event_id', '') AS event_id,
       coalesce(try_cast(body ->> 'event_time' AS BIGINT), 0) AS event_time,
       coalesce(try_cast(body ->> 'ingestion_time' AS BIGINT), 0) AS ingestion_time,
       coalesce(body ->> 'session_id', '') AS session_id,
       coalesce(body ->> 'usuario_id', '') AS usuario_id,
       coalesce(body ->> 'username', '') AS username, coalesce(body ->> 'source', '') AS source,
       coalesce(body ->> 'payload', '{}') AS payload
FROM polls WHERE reason IS NULL
