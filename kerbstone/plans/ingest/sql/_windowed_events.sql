-- Events with the ids and the five-minute window under which they land.
SELECT * REPLACE (coalesce(nullif(usuario_id, ''), 'unknown') AS usuario_id,
                  coalesce(nullif(session_id, ''), 'no_session') AS session_id),
       floor(event_time / 300000)::BIGINT * 300000 AS start_ms
FROM telemetry_events
