SELECT usuario_id, last(session_id ORDER BY n) AS session_id, max(event_time) AS last_event_time,
       last(physics.SpeedKmh ORDER BY n) FILTER (physics IS NOT NULL) AS speed_kmh,
       last(physics.Fuel ORDER BY n) FILTER (physics IS NOT NULL) AS fuel,
       last(graphics.CompletedLaps ORDER BY n) FILTER (graphics IS NOT NULL) AS lap_no,
       last(graphics.Position ORDER BY n) FILTER (graphics IS NOT NULL) AS race_position,
       last(statics.Track ORDER BY n) FILTER (statics IS NOT NULL) AS track,
       last(statics.CarModel ORDER BY n) FILTER (statics IS NOT NULL) AS car_model
FROM (SELECT *, row_number() OVER (ORDER BY event_time, record_id) AS n FROM telemetry_events)
WHERE usuario_id <> '' GROUP BY usuario_id
