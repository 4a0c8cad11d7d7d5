-- uses: envelopes
SELECT topic, partition_no, msg_offset,
       CASE WHEN json_type(payload, '$.PacketID') LIKE '%BIGINT'
            THEN try_cast(payload ->> 'PacketID' AS INT) END AS packet_id,
       CASE WHEN json_type(payload, '$.SpeedKmh') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (payload ->> 'SpeedKmh')::FLOAT END AS speed_kmh,
       CASE WHEN json_type(payload, '$.CompletedLaps') LIKE '%BIGINT'
            THEN try_cast(payload ->> 'CompletedLaps' AS INT) END AS completed_laps,
       CASE WHEN json_type(payload, '$.Track') = 'VARCHAR' THEN payload ->> 'Track' END AS track
FROM envelopes
