-- uses: physics_on_laps
WITH readings AS (
    SELECT *, physics.Fuel::DOUBLE AS fuel, physics.Fuel::DOUBLE - lag(physics.Fuel::DOUBLE) OVER (
        PARTITION BY usuario_id, session_id ORDER BY event_time, record_id) AS change
    FROM physics_on_laps WHERE isfinite(physics.Fuel) AND physics.Fuel > 0)
SELECT usuario_id, session_id, lap_no,
       coalesce(sum(-change) FILTER (change < 0), 0) AS fuel_used,
       coalesce(sum(change) FILTER (change > 0), 0) AS fuel_added,
       last(fuel ORDER BY event_time, record_id) AS fuel_left,
       fuel_left / nullif(fuel_used, 0) AS laps_left
FROM readings WHERE lap_no IS NOT NULL GROUP BY usuario_id, session_id, lap_no
