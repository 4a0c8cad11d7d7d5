-- uses: aligned
SELECT record_id, session_id, event_time, graphics.CompletedLaps AS lap_no,
       graphics.NormalizedCarPosition AS track_position, physics_record_id, age_ms, speed_kmh, gas,
       brake, gear
FROM aligned
