-- uses: samples
WITH readings AS (
    SELECT record_id, session_id, event_time, zones.name, physics.CarDamage[place]::DOUBLE AS damage
    FROM samples, (VALUES (1, 'front'), (2, 'rear'), (3, 'left'), (4, 'right'), (5, 'centre'))
        zones(place, name)),
rises AS (
    SELECT *, damage - lag(damage) OVER (
        PARTITION BY session_id, name ORDER BY event_time, record_id) AS increase
    FROM readings WHERE isfinite(damage) QUALIFY increase > 0),
spots AS (
    SELECT session_id, event_time, graphics.CompletedLaps AS lap_no,
           graphics.NormalizedCarPosition AS track_position
    FROM samples WHERE graphics IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY session_id, event_time))
SELECT record_id, name AS "zone", r.session_id, r.event_time, damage, increase, lap_no,
       track_position
FROM rises r ASOF LEFT JOIN spots s ON r.session_id = s.session_id AND r.event_time >= s.event_time
