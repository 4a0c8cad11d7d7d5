-- uses: setups
WITH sessions AS (
    SELECT session_id, epoch_ms(min(event_time))::DATE AS start_date,
           coalesce(track, 'unknown') AS track, coalesce(car_model, 'unknown') AS car_model,
           max(event_time) - min(event_time) AS duration,
           list(DISTINCT nullif(usuario_id, '')) AS users
    FROM telemetry_events JOIN setups USING (session_id) GROUP BY ALL)
SELECT start_date, coalesce(track, '') AS track, coalesce(car_model, '') AS car_model,
       count(*) AS sessions, list_unique(flatten(list(users)))::BIGINT AS drivers,
       sum(duration)::BIGINT AS driven_ms
FROM sessions GROUP BY start_date, ROLLUP (sessions.track, sessions.car_model)
