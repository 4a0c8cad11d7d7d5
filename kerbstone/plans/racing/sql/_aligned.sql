-- uses: samples
WITH cars AS (
    SELECT session_id, event_time, record_id, physics.SpeedKmh, physics.Gas, physics.Brake,
           physics.Gear
    FROM samples WHERE physics IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY session_id, event_time))
SELECT g.record_id, g.session_id, g.event_time, g.graphics, c.record_id AS physics_record_id,
       g.event_time - c.event_time AS age_ms, c.SpeedKmh AS speed_kmh, c.Gas AS gas,
       c.Brake AS brake, c.Gear AS gear
FROM (SELECT * FROM samples WHERE graphics IS NOT NULL) g
ASOF LEFT JOIN cars c ON g.session_id = c.session_id AND g.event_time >= c.event_time
