-- uses: envelopes, latest_schemas, declared_fields
WITH targets AS (
    SELECT topic, list(field_name) AS wanted,
           coalesce(list(field_name) FILTER (NOT has_default), []) AS required
    FROM latest_schemas JOIN declared_fields USING (schema_text) GROUP BY ALL),
compared AS (
    SELECT *, json_keys(payload) AS names FROM envelopes LEFT JOIN targets USING (topic))
SELECT topic, partition_no, msg_offset, CASE
           WHEN wanted IS NULL THEN 'no_schema'
           WHEN NOT list_has_all(names, required) THEN 'incompatible'
           WHEN list_has_all(names, wanted) AND list_has_all(wanted, names) THEN 'current'
           ELSE 'upgraded' END AS status,
       if(status = 'upgraded', list_sort([n FOR n IN wanted IF NOT list_contains(names, n)]), [])
           AS defaulted_fields,
       if(status = 'upgraded', list_sort([n FOR n IN names IF NOT list_contains(wanted, n)]), [])
           AS dropped_fields
FROM compared
