SELECT record_id, topic, coalesce(nullif(usuario_id, ''), 'unknown') AS usuario_id,
       coalesce(nullif(session_id, ''), 'no_session') AS session_id, event_id,
       epoch_ms(event_time) AS event_ts,
       CASE WHEN physics IS NOT NULL THEN 'physics' WHEN graphics IS NOT NULL THEN 'graphics'
            WHEN statics IS NOT NULL THEN 'statics' ELSE 'none' END AS payload_kind,
       count(*) OVER same_event AS copies
FROM telemetry_events e
WINDOW same_event AS (
    PARTITION BY topic, e.usuario_id, e.session_id, event_id, if(e.session_id = '', event_time, 0))
QUALIFY record_id = min(record_id) OVER same_event
