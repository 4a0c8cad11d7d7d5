-- The first delivery of each event in a session.
SELECT * FROM telemetry_events
WHERE record_id IN (
    SELECT min(record_id) FROM telemetry_events WHERE session_id <> ''
    GROUP BY topic, usuario_id, session_id, event_id)
