-- uses: envelopes, registered
SELECT schema_id, topic, partition_no, msg_offset, broker_ts AS first_seen,
       coalesce(subject, '') AS subject, coalesce(schema_version, 0) AS schema_version
FROM envelopes LEFT JOIN registered USING (schema_id)
QUALIFY row_number() OVER (
    PARTITION BY schema_id ORDER BY broker_ts, topic, partition_no, msg_offset) = 1
