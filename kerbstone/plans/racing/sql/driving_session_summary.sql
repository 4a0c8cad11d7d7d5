-- uses: setups
SELECT usuario_id, session_id, display_name, epoch_ms(min(event_time)) AS started_at,
       epoch_ms(max(event_time)) AS ended_at, count(DISTINCT (topic, event_id)) AS events, track,
       car_model, max(graphics.CompletedLaps) AS completed_laps,
       min(graphics.IBestTime) FILTER (graphics.IBestTime BETWEEN 1 AND 2147483646) AS best_lap_ms,
       max(physics.SpeedKmh::DOUBLE) FILTER (isfinite(physics.SpeedKmh)) AS top_speed
FROM telemetry_events JOIN setups USING (session_id) LEFT JOIN app_users ON id = usuario_id
GROUP BY ALL
