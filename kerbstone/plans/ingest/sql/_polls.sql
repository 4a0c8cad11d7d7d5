WITH unframed AS (
    SELECT *, try_cast('0x' || hex(msg_value[2:5]) AS BIGINT) AS schema_id,
           try_cast(try(decode(msg_value[6:])) AS JSON) AS body
    FROM topic_messages)
SELECT *, CASE
    WHEN msg_value IS NULL THEN 'tombstone'
    WHEN octet_length(msg_value) < 5 THEN 'too_short'
    WHEN hex(msg_value[1:1]) <> '00' THEN 'bad_magic'
    WHEN json_type(body) = 'OBJECT'
        AND list_has_all(['VARCHAR', 'NULL'], json_type(
            body, ['$.event_id', '$.session_id', '$.usuario_id', '$.username', '$.source']))
        AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'],
                         json_type(body, ['$.event_time', '$.ingestion_time']))
        AND coalesce(json_type(body, '$.payload'), 'NULL') IN ('OBJECT', 'NULL') THEN NULL
    ELSE 'bad_body' END AS reason
FROM unframed
