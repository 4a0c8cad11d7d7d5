-- uses: laps
SELECT track, rain, rain_tyres, count(*) AS laps, count(DISTINCT usuario_id) AS drivers,
       min(lap_ms) AS best_ms, avg(lap_ms) AS mean_ms, avg(lap_ms) / max(dry_ms) AS dry_ratio
FROM (SELECT *, avg(lap_ms) FILTER (rain = 0) OVER (PARTITION BY track) AS dry_ms
      FROM laps WHERE is_clean AND track IS NOT NULL AND rain IS NOT NULL)
GROUP BY ALL
