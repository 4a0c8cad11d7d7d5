WITH outer_fields AS (
    SELECT schema_text, unnest(json_extract(try_cast(schema_text AS JSON), '$.fields[*]')) AS field
    FROM (SELECT DISTINCT schema_text FROM schema_registry)),
inner_fields AS (
    SELECT schema_text, unnest(json_extract(field, '$.type.fields[*]')) AS field
    FROM outer_fields WHERE (field ->> 'name') = 'payload')
SELECT schema_text, field ->> 'name' AS field_name, json_exists(field, '$.default') AS has_default,
       len(regexp_extract_all(field ->> 'type', 'array')) AS depth,
       regexp_extract(field ->> 'type', 'int|float|string') AS item
FROM inner_fields
