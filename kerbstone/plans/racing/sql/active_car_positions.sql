WITH slots AS (
    SELECT record_id, session_id, graphics.CarID AS ids, graphics.CarCoordinates AS spots,
           graphics.PlayerCarID AS player_id,
           unnest(generate_series(1, least(graphics.ActiveCars, len(graphics.CarID))))::INT AS slot
    FROM telemetry_events WHERE graphics.ActiveCars > 0 AND graphics.CarID IS NOT NULL),
cars AS (
    SELECT record_id, slot, session_id, ids[slot] AS car_id, spots[slot][1] AS x,
           spots[slot][2] AS y, spots[slot][3] AS z,
           slot IS NOT DISTINCT FROM
               min(slot) FILTER (ids[slot] = player_id) OVER (PARTITION BY record_id) AS is_player
    FROM slots),
measured AS (
    SELECT c.*, sqrt((c.x::DOUBLE - p.x) ** 2 + (c.y::DOUBLE - p.y) ** 2
                     + (c.z::DOUBLE - p.z) ** 2) AS distance_m
    FROM cars c LEFT JOIN cars p ON p.record_id = c.record_id AND p.is_player)
SELECT * REPLACE (CASE WHEN isfinite(distance_m) THEN distance_m END AS distance_m) FROM measured
