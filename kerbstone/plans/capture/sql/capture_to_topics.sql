-- uses: attributed_pages, latest_schemas
SELECT capture_id, run_id, topic, schema_id, session_ordinal, usuario_id, username,
       floor(epoch_us(captured_at) / 1000)::BIGINT AS event_time, packet_id
FROM attributed_pages LEFT JOIN latest_schemas USING (topic)
