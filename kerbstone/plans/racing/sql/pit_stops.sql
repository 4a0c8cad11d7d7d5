-- uses: samples
WITH states AS (
    SELECT session_id, event_time, record_id, graphics.IsInPitLane = 1 AS in_lane,
           graphics.IsInPit = 1 AS standing, graphics.CompletedLaps AS lap_no,
           count(*) FILTER (graphics.IsInPitLane <> 1) OVER w AS rows_on_track,
           row_number() OVER w AS n, lead(event_time) OVER w AS next_time,
           lag(graphics.CurrentTyreSet) OVER w AS set_before,
           lead(graphics.CurrentTyreSet) OVER w AS set_after
    FROM samples WHERE graphics.IsInPitLane IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY event_time, record_id))
SELECT first(record_id ORDER BY n) AS first_record_id, session_id, min(event_time) AS entry_time,
       first(lap_no ORDER BY n) AS lap_no, last(next_time ORDER BY n) - min(event_time) AS lane_ms,
       coalesce(sum(next_time - event_time) FILTER (standing), 0)::BIGINT AS stopped_ms,
       first(set_before ORDER BY n) <> last(set_after ORDER BY n) AS tyres_changed
FROM states WHERE in_lane AND rows_on_track > 0 GROUP BY session_id, rows_on_track
