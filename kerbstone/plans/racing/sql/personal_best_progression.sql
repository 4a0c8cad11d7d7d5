-- uses: laps
SELECT usuario_id, session_id, lap_no, track, epoch_ms(start_time) AS started_at,
       row_number() OVER earlier AS attempt, lap_ms, min(lap_ms) OVER earlier - lap_ms AS gain_ms
FROM laps WHERE is_clean AND track IS NOT NULL
WINDOW earlier AS (PARTITION BY usuario_id, track ORDER BY start_time, session_id, lap_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY gain_ms IS NULL OR gain_ms > 0
