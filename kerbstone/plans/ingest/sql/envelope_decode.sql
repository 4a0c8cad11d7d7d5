-- uses: envelopes, registered
SELECT topic, partition_no, msg_offset, nullif(try(decode(msg_key)), '') AS message_key, schema_id,
       coalesce(subject, '') AS subject, coalesce(schema_version, 0) AS schema_version, event_id,
       event_time, ingestion_time, session_id, usuario_id, username, source,
       list_unique(json_keys(payload))::INT AS payload_fields
FROM envelopes LEFT JOIN registered USING (schema_id)
