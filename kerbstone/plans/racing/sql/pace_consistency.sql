-- uses: laps
SELECT usuario_id, session_id, count(*) AS clean_laps, min(lap_ms) AS best_ms,
       avg(lap_ms) AS mean_ms, median(lap_ms::DOUBLE) AS median_ms,
       stddev_samp(lap_ms) AS stddev_ms, stddev_samp(lap_ms) / avg(lap_ms) AS variation
FROM laps WHERE is_clean GROUP BY ALL
