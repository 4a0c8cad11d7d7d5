-- uses: bronze, typed_fields
SELECT topic, partition_no, msg_offset, usuario_id, session_id,
       epoch_ms(floor(epoch_us(broker_ts) / 300000000)::BIGINT * 300000) AS window_start,
       year(epoch_ms(event_time)) AS "year", month(epoch_ms(event_time)) AS "month",
       day(epoch_ms(event_time)) AS "day", hour(epoch_ms(event_time)) AS "hour",
       if(topic <> 'telemetry.static.v1', packet_id, NULL) AS packet_id,
       if(topic = 'telemetry.physics.v1', speed_kmh, NULL) AS speed_kmh,
       if(topic = 'telemetry.graphics.v1', completed_laps, NULL) AS completed_laps,
       if(topic = 'telemetry.static.v1', track, NULL) AS track
FROM bronze JOIN typed_fields USING (topic, partition_no, msg_offset)
WHERE topic IN ('telemetry.physics.v1', 'telemetry.graphics.v1', 'telemetry.static.v1')
