-- uses: samples
SELECT usuario_id, session_id, epoch_ms(floor(event_time / 10000)::BIGINT * 10000) AS bucket_start,
       count(*) AS samples,
       min(physics.SpeedKmh::DOUBLE) FILTER (isfinite(physics.SpeedKmh)) AS min_speed,
       avg(physics.SpeedKmh::DOUBLE) FILTER (isfinite(physics.SpeedKmh)) AS mean_speed,
       max(physics.SpeedKmh::DOUBLE) FILTER (isfinite(physics.SpeedKmh)) AS max_speed,
       avg(physics.Gas::DOUBLE) FILTER (isfinite(physics.Gas)) AS mean_gas,
       avg(physics.Brake::DOUBLE) FILTER (isfinite(physics.Brake)) AS mean_brake,
       max(physics.RPM) AS max_rpm,
       last(physics.Gear ORDER BY event_time, record_id) AS last_gear
FROM samples WHERE physics IS NOT NULL GROUP BY ALL
