-- uses: physics_on_laps, wheels
WITH readings AS (
    SELECT usuario_id, session_id, lap_no, wheel, physics.TyreCoreTemp[place]::DOUBLE AS core,
           physics.WheelPressure[place]::DOUBLE AS pressure,
           physics.BrakeTemp[place]::DOUBLE AS brake, physics.PadLife[place]::DOUBLE AS pad
    FROM physics_on_laps, wheels WHERE lap_no IS NOT NULL)
SELECT usuario_id, session_id, lap_no, wheel, count(*) AS samples,
       avg(core) FILTER (isfinite(core)) AS mean_temp,
       max(core) FILTER (isfinite(core)) AS max_temp,
       avg(pressure) FILTER (isfinite(pressure)) AS mean_pressure,
       max(brake) FILTER (isfinite(brake)) AS max_brake_temp,
       max(pad) FILTER (isfinite(pad) AND pad > 0)
           - min(pad) FILTER (isfinite(pad) AND pad > 0) AS pad_wear
FROM readings GROUP BY ALL
