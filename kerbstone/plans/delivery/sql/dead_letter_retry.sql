-- uses: letters, latest_schemas
SELECT message_id, topic, message_key, schema_id, CASE
           WHEN coalesce(schema_id, 0) NOT BETWEEN 1 AND 4294967295 THEN 'no_schema'
           WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty_payload'
           ELSE 'republished' END AS outcome,
       CASE WHEN outcome = 'republished' THEN unhex(lpad(hex(schema_id), 10, '0')) || payload
           END AS msg_value
FROM letters LEFT JOIN latest_schemas USING (topic) WHERE is_pending
