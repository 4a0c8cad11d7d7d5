-- uses: samples, sample_setups
WITH racing AS (
    SELECT session_id, usuario_id, graphics.Position AS place, graphics.CompletedLaps AS laps,
           graphics.GapAhead AS gap, row_number() OVER race AS step,
           coalesce(lead(event_time) OVER race - event_time, 0) AS lasted,
           coalesce(graphics.Position - lead(graphics.Position) OVER race, 0) AS gain
    FROM samples WHERE graphics.Session = 2 AND graphics.Status = 2 AND graphics.Position > 0
    WINDOW race AS (PARTITION BY session_id ORDER BY event_time, record_id))
SELECT session_id, last(usuario_id ORDER BY step) AS usuario_id, track,
       first(place ORDER BY step) AS start_position, last(place ORDER BY step) AS final_position,
       min(place) AS best_position, last(laps ORDER BY step) AS completed_laps,
       sum(greatest(gain, 0))::BIGINT AS places_gained,
       sum(greatest(-gain, 0))::BIGINT AS places_lost,
       sum(if(place = 1, lasted, 0))::BIGINT AS leading_ms,
       sum(if(place > 1 AND gap BETWEEN 1 AND 1000, lasted, 0))::BIGINT AS chasing_ms
FROM racing LEFT JOIN sample_setups USING (session_id) GROUP BY session_id, track
