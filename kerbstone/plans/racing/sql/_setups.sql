SELECT session_id, max(nullif(statics.Track, '')) AS track,
       max(nullif(statics.CarModel, '')) AS car_model
FROM telemetry_events WHERE session_id <> '' GROUP BY session_id
