-- uses: laps
WITH RECURSIVE fitted AS (
    SELECT 0 AS turn, usuario_id, track, coalesce(rain, 0) AS rain, ln(lap_ms) AS y,
           0::DOUBLE AS effect
    FROM laps WHERE is_clean AND track IS NOT NULL
    UNION ALL
    SELECT turn + 1, usuario_id, track, rain, y, sum(y - level) OVER own / (count(*) OVER own + 1)
    FROM (SELECT *, avg(y - effect) OVER (PARTITION BY track, rain) AS level
          FROM fitted WHERE turn < 10)
    WINDOW own AS (PARTITION BY usuario_id))
SELECT usuario_id, count(*) AS laps, exp(max(effect)) AS pace_factor
FROM fitted WHERE turn = 10 GROUP BY ALL
