-- uses: envelopes
WITH events AS (
    SELECT usuario_id, session_id, broker_ts::DATE AS load_day,
           list_transform(['CompletedLaps', 'ILastTime', 'IsValidLap', 'IsInPitLane'], lambda key:
               if(json_type(payload, key) LIKE '%BIGINT', try_cast(payload ->> key AS INT), NULL))
               AS shown
    FROM envelopes
    WHERE topic = 'telemetry.graphics.v1' AND '' NOT IN (usuario_id, session_id, event_id)
    QUALIFY row_number() OVER (
        PARTITION BY usuario_id, session_id, event_id
        ORDER BY broker_ts, partition_no, msg_offset) = 1),
driven AS (
    SELECT usuario_id, session_id, shown[1] AS lap_no, list(DISTINCT load_day) AS days,
           max(shown[2]) FILTER (shown[2] BETWEEN 1 AND 2147483646) AS last_ms,
           bool_and(coalesce(shown[3] = 1 AND shown[4] = 0, false)) AS is_tidy
    FROM events WHERE shown[1] IS NOT NULL GROUP BY ALL),
timed AS (
    SELECT lap.*, later.last_ms AS lap_ms, if(lap.is_tidy, later.last_ms, NULL) AS clean_ms
    FROM driven lap LEFT JOIN driven later ON later.usuario_id = lap.usuario_id
        AND later.session_id = lap.session_id AND later.lap_no = lap.lap_no::BIGINT + 1)
SELECT usuario_id, session_id, count(*) AS laps, count(lap_ms) AS timed_laps,
       count(clean_ms) AS clean_laps, min(clean_ms) AS best_ms, avg(clean_ms) AS mean_ms,
       stddev_samp(clean_ms) AS stddev_ms, len(list_distinct(flatten(list(days)))) AS load_days
FROM timed GROUP BY ALL
