WITH spans AS (
    SELECT session_id, min(event_time) AS first_ms, max(event_time) AS last_ms
    FROM telemetry_events WHERE session_id <> '' GROUP BY ALL),
open_in AS (
    SELECT *, 3600000 * unnest(generate_series(floor(first_ms / 3600000)::BIGINT,
                                               floor(last_ms / 3600000)::BIGINT)) AS hour_ms
    FROM spans),
company AS (
    SELECT a.session_id, a.hour_ms, a.first_ms, count(*) AS together
    FROM open_in a JOIN open_in b ON a.hour_ms = b.hour_ms
        AND greatest(a.first_ms, a.hour_ms) BETWEEN b.first_ms AND b.last_ms
    GROUP BY ALL)
SELECT epoch_ms(hour_ms) AS hour_start, count(*) AS open_sessions,
       count(*) FILTER (first_ms >= hour_ms) AS started, max(together) AS peak
FROM company GROUP BY hour_ms
