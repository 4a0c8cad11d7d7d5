-- uses: samples
SELECT session_id, max(nullif(statics.Track, '')) AS track,
       max(nullif(statics.CarModel, '')) AS car_model
FROM samples GROUP BY session_id
