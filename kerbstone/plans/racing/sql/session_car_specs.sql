SELECT DISTINCT session_id, statics.CarModel AS car_model, s.car_model IS NOT NULL AS listed,
       s.* EXCLUDE (car_model, display_pages)
FROM telemetry_events LEFT JOIN car_specs s ON s.car_model = statics.CarModel
WHERE session_id <> '' AND statics.CarModel <> ''
