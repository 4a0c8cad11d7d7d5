-- uses: laps
SELECT usuario_id, session_id, lap_no, track, epoch_ms(start_time) AS started_at, lap_ms, is_valid,
       used_pit_lane, is_clean, tyre_set, rain
FROM laps
