-- uses: bronze
WITH events AS MATERIALIZED (
    SELECT topic, usuario_id, session_id, payload FROM bronze
    WHERE usuario_id <> 'unknown' AND session_id <> 'no_session' AND event_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY topic, usuario_id, session_id, event_id
        ORDER BY broker_ts, partition_no, msg_offset) = 1),
tracks AS (
    SELECT session_id, max(nullif(payload ->> 'Track', '')) AS track FROM events
    WHERE topic = 'telemetry.static.v1' AND json_type(payload, 'Track') = 'VARCHAR' GROUP BY ALL),
readings AS (
    SELECT usuario_id, session_id, list_transform(
               ['CompletedLaps', 'ILastTime', 'IsValidLap', 'IsInPitLane', 'CurrentTyreSet'],
               lambda key: if(json_type(payload, key) LIKE '%BIGINT',
                              try_cast(payload ->> key AS INT), NULL)) AS shown
    FROM events WHERE topic = 'telemetry.graphics.v1'),
driven AS (
    SELECT usuario_id, session_id, shown[1] AS lap_no, min(shown[5]) AS tyre_set,
           max(shown[2]) FILTER (shown[2] BETWEEN 1 AND 2147483646) AS last_ms,
           bool_and(coalesce(shown[3] = 1 AND shown[4] = 0, false)) AS is_tidy
    FROM readings WHERE shown[1] IS NOT NULL GROUP BY ALL),
timed AS (
    SELECT lap.*, if(lap.is_tidy, later.last_ms, NULL) AS clean_ms
    FROM driven lap LEFT JOIN driven later ON later.usuario_id = lap.usuario_id
        AND later.session_id = lap.session_id AND later.lap_no = lap.lap_no::BIGINT + 1)
SELECT usuario_id, session_id, tyre_set, track, count(*) AS laps, count(clean_ms) AS clean_laps,
       avg(clean_ms) AS mean_ms,
       if(count(clean_ms) > 1, regr_slope(clean_ms, lap_no), NULL) AS loss_ms_per_lap
FROM timed LEFT JOIN tracks USING (session_id) WHERE tyre_set IS NOT NULL GROUP BY ALL
