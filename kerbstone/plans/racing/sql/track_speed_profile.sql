-- uses: aligned, sample_setups
SELECT track, least(floor(graphics.NormalizedCarPosition::DOUBLE * 64), 63)::INT AS segment,
       count(*) AS samples, count(DISTINCT session_id) AS sessions,
       avg(speed_kmh::DOUBLE) AS mean_speed, max(speed_kmh::DOUBLE) AS max_speed,
       avg(gas::DOUBLE) AS mean_gas, avg((brake > 0)::INT) AS braking_share
FROM aligned JOIN sample_setups USING (session_id)
WHERE track IS NOT NULL AND graphics.Status = 2 AND graphics.IsInPitLane = 0
  AND graphics.NormalizedCarPosition BETWEEN 0 AND 1
  AND isfinite(speed_kmh) AND isfinite(gas) AND isfinite(brake)
GROUP BY ALL
