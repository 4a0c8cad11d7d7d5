WITH instants AS (
    SELECT topic, session_id, count(*) AS copies, event_time - lag(event_time) OVER (
        PARTITION BY topic, session_id ORDER BY event_time) AS step
    FROM telemetry_events WHERE session_id <> '' GROUP BY topic, session_id, event_time),
compared AS (
    SELECT *, quantile_disc(step, 0.5) OVER (PARTITION BY topic, session_id) AS usual FROM instants)
SELECT topic, session_id, sum(copies)::BIGINT AS records, count(*) AS instants,
       max(usual) AS usual_ms, max(step) AS longest_ms, count(*) FILTER (step > 3 * usual) AS gaps,
       coalesce(sum(step - usual) FILTER (step > 3 * usual), 0)::BIGINT AS lost_ms
FROM compared GROUP BY ALL
