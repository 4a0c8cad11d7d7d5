-- uses: samples, sample_setups, wheels
WITH readings AS (
    SELECT session_id, wheel, car_model, physics.TyreCoreTemp[place]::DOUBLE AS t,
           physics.WheelPressure[place]::DOUBLE AS p
    FROM samples JOIN sample_setups USING (session_id), wheels
    WHERE car_model IS NOT NULL AND isfinite(t) AND isfinite(p) AND t > 0 AND p > 0),
lines AS (
    SELECT car_model, wheel, if(min(t) < max(t), regr_slope(p, t), NULL) AS slope,
           if(min(t) < max(t), regr_intercept(p, t), NULL) AS intercept
    FROM readings GROUP BY ALL)
SELECT session_id, wheel, car_model, count(*) AS readings, slope, intercept,
       avg(p) AS mean_pressure, intercept + slope * avg(t) AS expected_pressure,
       mean_pressure / nullif(expected_pressure, 0) AS pressure_ratio
FROM readings JOIN lines USING (car_model, wheel)
GROUP BY session_id, wheel, car_model, slope, intercept
