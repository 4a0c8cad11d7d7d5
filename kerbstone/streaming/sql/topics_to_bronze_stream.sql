-- uses: bronze
SELECT topic, partition_no, msg_offset, bronze_table, event_id, event_time, ingestion_time,
       session_id, usuario_id, username, source, payload, year(window_start) AS "year",
       month(window_start) AS "month", day(window_start) AS "day", hour(window_start) AS "hour"
FROM bronze
