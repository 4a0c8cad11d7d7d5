WITH arrivals AS (
    SELECT *, floor(epoch_us(received_at) / 1000)::BIGINT AS received,
           floor(event_time / 300000)::BIGINT * 300000 + 300000 AS window_end
    FROM telemetry_events)
SELECT topic, date_trunc('hour', epoch_ms(received)) AS hour_start, count(*) AS records,
       count(*) FILTER (received >= window_end) AS late_records,
       count(*) FILTER (received < event_time) AS early_records,
       count(DISTINCT (usuario_id, session_id, window_end)) FILTER (received >= window_end)
           AS reopened_windows,
       max(received - window_end) FILTER (received >= window_end) AS max_lateness_ms
FROM arrivals GROUP BY ALL
