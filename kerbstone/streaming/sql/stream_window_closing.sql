-- uses: windowed_events
WITH windows AS (
    SELECT topic, usuario_id, session_id, start_ms, (start_ms + 300000) * 1000 AS end_micros,
           count(*) AS records,
           count(*) FILTER (epoch_us(received_at) < (start_ms + 300000) * 1000) AS in_time
    FROM windowed_events GROUP BY ALL),
clock AS (SELECT DISTINCT received_at, epoch_us(received_at) AS micros FROM telemetry_events)
SELECT topic, usuario_id, session_id, epoch_ms(start_ms) AS window_start,
       CASE WHEN in_time = 0 THEN 'never_opened' WHEN micros IS NULL THEN 'shutdown'
            ELSE 'clock' END AS closed_by,
       if(in_time > 0, received_at, NULL) AS closed_at, (in_time > 0)::BIGINT AS announcements,
       in_time AS announced_records, records - in_time AS corrections
FROM windows ASOF LEFT JOIN clock ON end_micros <= micros
