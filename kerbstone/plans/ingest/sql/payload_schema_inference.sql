-- uses: members
WITH RECURSIVE firsts AS (
    SELECT topic, field_name, count(*) AS messages,
           count(*) FILTER (json_type(member) = 'NULL') AS null_values,
           arg_min(member, (broker_ts, partition_no, msg_offset)) AS member
    FROM members GROUP BY ALL),
peeled AS (
    SELECT *, 0 AS depth FROM firsts
    UNION ALL
    SELECT topic, field_name, messages, null_values, json_extract(member, '$[0]'), depth + 1
    FROM peeled WHERE json_type(member) = 'ARRAY')
SELECT topic, field_name, repeat('array<', depth) || CASE json_type(member)
           WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'DOUBLE' THEN 'double' WHEN 'OBJECT' THEN 'struct' ELSE 'bigint'
       END || repeat('>', depth) AS field_type, messages, null_values
FROM peeled WHERE json_type(member) IS DISTINCT FROM 'ARRAY'
