-- uses: members, registered, declared_fields
WITH RECURSIVE declared AS (SELECT * FROM registered JOIN declared_fields USING (schema_text)),
parts AS (
    SELECT topic, partition_no, msg_offset, schema_id, field_name, item, depth, member
    FROM members JOIN declared USING (schema_id, field_name)
    UNION ALL
    SELECT topic, partition_no, msg_offset, schema_id, field_name, item, depth - 1,
           unnest(json_extract(member, '$[*]'))
    FROM parts WHERE depth > 0),
problems AS (
    SELECT topic, schema_id, '' AS field_name, 'unknown_schema' AS problem
    FROM envelopes ANTI JOIN declared USING (schema_id)
    UNION ALL
    SELECT topic, schema_id, field_name, 'missing'
    FROM (SELECT topic, schema_id, json_keys(payload) AS names FROM envelopes)
    JOIN declared USING (schema_id) WHERE NOT has_default AND NOT list_contains(names, field_name)
    UNION ALL
    SELECT topic, schema_id, field_name, 'unexpected'
    FROM members ANTI JOIN declared USING (schema_id, field_name)
    WHERE schema_id IN (SELECT schema_id FROM declared)
    UNION ALL
    SELECT topic, schema_id, field_name, 'wrong_type' FROM parts
    WHERE NOT CASE
        WHEN depth > 0 THEN json_type(member) = 'ARRAY'
        WHEN item = 'string' THEN json_type(member) = 'VARCHAR'
        WHEN item = 'float' THEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ELSE json_type(member) IN ('BIGINT', 'UBIGINT') AND try_cast(member AS INT) IS NOT NULL END
    GROUP BY topic, partition_no, msg_offset, schema_id, field_name)
SELECT *, count(*) AS messages FROM problems GROUP BY ALL
