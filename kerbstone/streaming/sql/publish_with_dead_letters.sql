-- uses: latest_schemas
SELECT topic, floor(event_time / 1000)::BIGINT AS batch_second, schema_id,
       count(*) FILTER (schema_id BETWEEN 1 AND 4294967295) AS published,
       count(*) - published AS dead_lettered
FROM telemetry_events LEFT JOIN latest_schemas USING (topic) GROUP BY 1, 2, 3
