-- uses: samples
WITH reports AS (
    SELECT usuario_id, session_id, event_time, arg_max(graphics.CompletedLaps, record_id) AS lap_no
    FROM samples WHERE graphics.CompletedLaps IS NOT NULL GROUP BY ALL)
SELECT p.usuario_id, p.session_id, p.event_time, p.record_id, p.physics, r.lap_no
FROM (SELECT * FROM samples WHERE physics IS NOT NULL) p
ASOF LEFT JOIN reports r
    ON p.usuario_id = r.usuario_id AND p.session_id = r.session_id AND p.event_time >= r.event_time
