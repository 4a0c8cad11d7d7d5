-- uses: samples
WITH pedals AS (
    SELECT session_id, event_time, record_id, physics.Brake::DOUBLE AS brake,
           physics.SpeedKmh::DOUBLE AS speed,
           coalesce(isfinite(physics.Brake) AND physics.Brake > 0, false) AS braking
    FROM samples WHERE physics IS NOT NULL),
zoned AS (
    SELECT *, count(*) FILTER (NOT braking) OVER w AS zone_no, lead(event_time) OVER w AS next_time
    FROM pedals WINDOW w AS (PARTITION BY session_id ORDER BY event_time, record_id))
SELECT first(record_id ORDER BY event_time, record_id) AS first_record_id, session_id,
       min(event_time) AS start_time,
       last(next_time ORDER BY event_time, record_id) - min(event_time) AS duration_ms,
       count(*) AS samples, max(brake) AS peak_brake,
       first(speed ORDER BY event_time, record_id) FILTER (isfinite(speed)) AS entry_speed,
       min(speed) FILTER (isfinite(speed)) AS min_speed
FROM zoned WHERE braking GROUP BY session_id, zone_no
