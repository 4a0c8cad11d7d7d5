-- uses: laps
SELECT usuario_id, track, count(*) AS laps, min(lap_ms) AS best_lap_ms,
       min(sector1) AS sector1_ms, min(sector2) AS sector2_ms, min(sector3)::INT AS sector3_ms,
       (min(sector1) + min(sector2) + min(sector3))::INT AS ideal_lap_ms
FROM (SELECT *, lap_ms::BIGINT - sector1 - sector2 AS sector3 FROM laps)
WHERE is_clean AND track IS NOT NULL AND sector1 > 0 AND sector2 > 0 AND sector3 > 0
GROUP BY ALL
