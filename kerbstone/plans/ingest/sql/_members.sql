-- uses: envelopes
SELECT topic, partition_no, msg_offset, broker_ts, schema_id,
       unnest(json_keys(payload)) AS field_name, unnest(json_extract(payload, '$.*')) AS member
FROM envelopes
