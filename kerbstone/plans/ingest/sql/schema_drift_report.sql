-- uses: envelopes, registered
SELECT topic, coalesce(schema_version, 0) AS schema_version, count(*) AS messages,
       list_sort(list(DISTINCT schema_id)) AS schema_ids,
       count(DISTINCT nullif(usuario_id, '')) AS drivers, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM envelopes LEFT JOIN registered USING (schema_id) GROUP BY ALL
