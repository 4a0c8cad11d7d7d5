-- uses: polls
SELECT DISTINCT topic, partition_no, msg_offset, reason,
       octet_length(msg_value)::INT AS value_bytes,
       if(reason = 'bad_body', schema_id, NULL) AS schema_id
FROM polls WHERE reason IS NOT NULL
