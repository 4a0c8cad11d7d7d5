WITH codes AS (
    SELECT record_id,
           unnest(['status', 'session', 'flag', 'penalty', 'grip', 'rain', 'rain', 'rain']) AS list,
           unnest(range(8)) AS place,
           unnest([graphics.Status, graphics.Session, graphics.Flag, graphics.Penalty,
                   graphics.TrackGripStatus, graphics.RainIntensity, graphics.RainIntensityIn10Min,
                   graphics.RainIntensityIn30Min]) AS code
    FROM telemetry_events WHERE graphics IS NOT NULL),
lists(list, first_code, labels) AS (VALUES
    ('status', 0, ['off', 'replay', 'live', 'pause']),
    ('session', -1, ['unknown', 'practice', 'qualify', 'race', 'hotlap', 'time_attack', 'drift',
                     'drag', 'hotstint', 'hotstint_superpole']),
    ('flag', 0, ['none', 'blue', 'yellow', 'black', 'white', 'checkered', 'penalty', 'green',
                 'orange']),
    ('grip', 0, ['green', 'fast', 'optimum', 'greasy', 'damp', 'wet', 'flooded']),
    ('rain', 0, ['none', 'drizzle', 'light', 'medium', 'heavy', 'thunderstorm']),
    ('penalty', 0, [
        'none', 'drive_through_cutting', 'stop_go_10_cutting', 'stop_go_20_cutting',
        'stop_go_30_cutting', 'disqualified_cutting', 'remove_best_lap_cutting',
        'drive_through_pit_speeding', 'stop_go_10_pit_speeding', 'stop_go_20_pit_speeding',
        'stop_go_30_pit_speeding', 'disqualified_pit_speeding', 'remove_best_lap_pit_speeding',
        'disqualified_ignored_mandatory_pit', 'post_race_time', 'disqualified_trolling',
        'disqualified_pit_entry', 'disqualified_pit_exit', 'disqualified_wrong_way',
        'drive_through_ignored_stint', 'disqualified_ignored_stint', 'disqualified_stint_limit'])),
labelled AS (
    SELECT record_id, list(coalesce(
        CASE WHEN code >= first_code THEN labels[code::BIGINT - first_code + 1] END,
        'unknown(' || code || ')') ORDER BY place) AS names
    FROM codes JOIN lists USING (list) GROUP BY record_id)
SELECT record_id, names[1] AS status, names[2] AS session_type, names[3] AS flag,
       names[4] AS penalty, names[5] AS track_grip, names[6] AS rain, names[7] AS rain_in_10_min,
       names[8] AS rain_in_30_min
FROM labelled
