-- uses: windowed_events
SELECT topic, usuario_id, session_id, epoch_ms(start_ms) AS window_start, count(*) AS records,
       count(*) FILTER (epoch_us(received_at) >= (start_ms + 300000) * 1000) AS late_records,
       list_sort(list(DISTINCT schema_version)) AS schema_versions,
       avg(physics.SpeedKmh::DOUBLE) FILTER (isfinite(physics.SpeedKmh)) AS mean_speed,
       max(physics.SpeedKmh::DOUBLE) FILTER (isfinite(physics.SpeedKmh)) AS max_speed
FROM windowed_events GROUP BY ALL
