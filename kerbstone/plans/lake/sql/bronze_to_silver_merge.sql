-- uses: envelopes, typed_fields
SELECT topic, partition_no, msg_offset, usuario_id, session_id, event_id, event_time,
       count(*) OVER same_event AS copies, max(broker_ts) OVER same_event AS last_seen, speed_kmh,
       completed_laps, track
FROM envelopes JOIN typed_fields USING (topic, partition_no, msg_offset)
WINDOW same_event AS (PARTITION BY topic, usuario_id, session_id, event_id,
                      if(session_id = '' OR event_id = '', event_time, 0))
QUALIFY row_number() OVER (same_event ORDER BY broker_ts, partition_no, msg_offset) = 1
