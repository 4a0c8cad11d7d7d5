-- uses: laps
WITH classed AS (
    SELECT laps.*, coalesce(car_class, 'unknown') AS car_class
    FROM laps LEFT JOIN car_specs USING (car_model) WHERE is_clean AND track IS NOT NULL),
entries AS (
    SELECT * FROM classed
    QUALIFY row_number() OVER (
        PARTITION BY track, car_class, usuario_id ORDER BY lap_ms, session_id, lap_no) = 1)
SELECT track, car_class, (row_number() OVER board)::INT AS place, usuario_id, display_name,
       session_id, lap_no, lap_ms, lap_ms - min(lap_ms) OVER board AS gap_ms
FROM entries LEFT JOIN app_users ON id = usuario_id
WINDOW board AS (PARTITION BY track, car_class ORDER BY lap_ms, usuario_id)
QUALIFY place <= 10
