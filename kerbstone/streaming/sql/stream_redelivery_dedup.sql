-- Any delivery may stand for its event; within one batch it is the first.
SELECT topic, usuario_id, session_id, event_id, event_time, min(record_id) AS record_id,
       arg_min(received_at, record_id) AS received_at
FROM telemetry_events GROUP BY ALL
