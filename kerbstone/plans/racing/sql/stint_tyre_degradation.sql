-- uses: laps
SELECT usuario_id, session_id, tyre_set, min(lap_no) AS first_lap, max(lap_no) AS last_lap,
       count(*) FILTER (is_clean) AS clean_laps, avg(lap_ms) FILTER (is_clean) AS mean_ms,
       CASE WHEN count(*) FILTER (is_clean) > 1
            THEN regr_slope(lap_ms, lap_no) FILTER (is_clean) END AS loss_ms_per_lap
FROM laps WHERE tyre_set IS NOT NULL GROUP BY usuario_id, session_id, tyre_set
