-- uses: setups
WITH driven AS (
    SELECT usuario_id, session_id, graphics.CompletedLaps AS lap_no,
           min(event_time) AS start_time,
           max(graphics.ILastTime) FILTER (graphics.ILastTime BETWEEN 1 AND 2147483646) AS shown,
           bool_and(graphics.IsValidLap IS NOT DISTINCT FROM 1) AS is_valid,
           bool_or(graphics.IsInPitLane IS NOT DISTINCT FROM 1) AS used_pit_lane,
           bool_and(graphics.IsInPitLane IS NOT DISTINCT FROM 0) AS stayed_on_track,
           bool_or(graphics.RainTyres IS NOT DISTINCT FROM 1) AS rain_tyres,
           min(graphics.CurrentTyreSet) AS tyre_set,
           max(graphics.RainIntensity) AS rain,
           max(graphics.LastSectorTime) FILTER (graphics.CurrentSectorIndex = 1) AS sector1,
           max(graphics.LastSectorTime) FILTER (graphics.CurrentSectorIndex = 2) AS sector2
    FROM telemetry_events
    WHERE usuario_id <> '' AND session_id <> '' AND graphics.CompletedLaps IS NOT NULL
    GROUP BY ALL)
SELECT lap.*, track, car_model, later.shown AS lap_ms,
       later.shown IS NOT NULL AND lap.is_valid AND lap.stayed_on_track AS is_clean
FROM driven lap
JOIN setups ON setups.session_id = lap.session_id
LEFT JOIN driven later ON later.usuario_id = lap.usuario_id AND later.session_id = lap.session_id
    AND later.lap_no = lap.lap_no::BIGINT + 1
