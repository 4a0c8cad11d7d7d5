-- uses: samples, sample_setups
WITH cars AS (
    SELECT session_id, event_time, physics.SpeedKmh::DOUBLE AS speed,
           physics.SteerAngle::DOUBLE AS steering
    FROM samples WHERE isfinite(physics.SpeedKmh) AND isfinite(physics.SteerAngle)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY session_id, event_time)),
driven AS MATERIALIZED (
    SELECT track, usuario_id, g.session_id, graphics.CompletedLaps AS lap_no, speed, steering,
           floor(graphics.NormalizedCarPosition::DOUBLE * 64)::INT AS segment
    FROM (SELECT * FROM samples JOIN sample_setups USING (session_id)
          WHERE track IS NOT NULL AND usuario_id <> '' AND graphics.CompletedLaps IS NOT NULL
            AND graphics.Status = 2 AND graphics.IsInPitLane = 0
            AND graphics.NormalizedCarPosition >= 0 AND graphics.NormalizedCarPosition < 1) g
    ASOF JOIN cars c ON g.session_id = c.session_id AND g.event_time >= c.event_time),
turning AS (
    SELECT track, segment, sign(avg(steering))::INT AS direction,
           segment - row_number() OVER (PARTITION BY track, direction ORDER BY segment) AS run
    FROM driven GROUP BY track, segment HAVING abs(avg(steering)) > 0.1),
corners AS (
    SELECT track, direction, min(segment) AS first_segment, max(segment) AS last_segment
    FROM turning GROUP BY track, direction, run),
passes AS (
    SELECT track, first_segment, last_segment, direction, usuario_id, session_id, lap_no,
           min(speed) AS lowest
    FROM driven JOIN corners USING (track)
    WHERE segment BETWEEN first_segment AND last_segment GROUP BY ALL)
SELECT track, first_segment, last_segment, direction, usuario_id, count(*) AS passes,
       median(lowest) AS apex_speed,
       max(median(lowest)) OVER (PARTITION BY track, first_segment) AS best_apex_speed
FROM passes GROUP BY track, first_segment, last_segment, direction, usuario_id
