-- uses: wheels
WITH physics_rows AS (SELECT * FROM telemetry_events WHERE physics IS NOT NULL),
readings AS (
    SELECT schema_version,
           unnest(['Gas', 'Brake', 'Clutch', 'SteerAngle', 'SpeedKmh', 'Fuel']) AS channel,
           unnest([physics.Gas, physics.Brake, physics.Clutch, physics.SteerAngle,
                   physics.SpeedKmh, physics.Fuel])::DOUBLE AS reading,
           unnest([0, 0, 0, -1, 0, 0]) AS low, unnest([1, 1, 1, 1, NULL, NULL]) AS high
    FROM physics_rows
    UNION ALL
    SELECT schema_version, unnest(['WheelPressure', 'PadLife', 'TyreCoreTemp']),
           unnest([physics.WheelPressure[place], physics.PadLife[place],
                   physics.TyreCoreTemp[place]]),
           unnest([0, 0, NULL]), NULL
    FROM physics_rows, wheels)
SELECT schema_version, channel, count(*) AS readings,
       count(*) FILTER (reading IS NULL) AS null_readings,
       count(*) FILTER (NOT isfinite(reading)) AS non_finite,
       count(*) FILTER (isfinite(reading) AND (reading < low OR reading > high)) AS out_of_range,
       min(reading) FILTER (isfinite(reading)) AS min_value,
       max(reading) FILTER (isfinite(reading)) AS max_value
FROM readings GROUP BY ALL
