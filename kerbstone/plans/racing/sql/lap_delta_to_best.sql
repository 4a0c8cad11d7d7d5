-- uses: laps
WITH points AS (
    SELECT usuario_id, session_id, graphics.CompletedLaps AS lap_no, event_time, record_id,
           graphics.NormalizedCarPosition::DOUBLE AS pos, graphics.ICurrentTime::DOUBLE AS clock
    FROM telemetry_events
    WHERE isfinite(graphics.NormalizedCarPosition) AND graphics.ICurrentTime IS NOT NULL),
steps AS (
    SELECT *, lead(pos) OVER lap AS next_pos, lead(clock) OVER lap AS next_clock FROM points
    WINDOW lap AS (PARTITION BY usuario_id, session_id, lap_no ORDER BY event_time, record_id)),
clean AS (
    SELECT usuario_id, session_id, lap_no, first_value(lap_no) OVER (
        PARTITION BY usuario_id, session_id ORDER BY lap_ms, lap_no) AS best_lap_no
    FROM laps WHERE is_clean),
splits AS (
    SELECT usuario_id, session_id, lap_no, mark::INT AS mark,
           clock + (next_clock - clock) * (mark / 16 - pos) / (next_pos - pos) AS elapsed_ms,
           best_lap_no
    FROM steps JOIN clean USING (usuario_id, session_id, lap_no)
    JOIN range(1, 16) marks(mark) ON pos < mark / 16 AND next_pos >= mark / 16
    QUALIFY row_number() OVER (
        PARTITION BY usuario_id, session_id, lap_no, mark ORDER BY event_time, record_id) = 1)
SELECT *, elapsed_ms - max(elapsed_ms) FILTER (lap_no = best_lap_no)
                       OVER (PARTITION BY usuario_id, session_id, mark) AS delta_ms
FROM splits
