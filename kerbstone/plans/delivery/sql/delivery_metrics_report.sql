WITH journal AS (
    SELECT DISTINCT log_id, run_id, event_kind AS kind, messages,
           epoch_ms(floor(epoch_us(logged_at) / 30000000)::BIGINT * 30000 + 30000) AS report_at
    FROM delivery_log)
SELECT DISTINCT run_id, report_at,
       (sum(if(kind = 'enqueue', messages, 0)) OVER w)::BIGINT AS enqueued,
       (sum(if(kind IN ('publish_ok', 'retry_ok'), messages, 0)) OVER w)::BIGINT AS dequeued,
       count(*) FILTER (kind = 'publish_error') OVER w AS publish_errors,
       (sum(if(kind = 'buffer_error', messages, 0)) OVER w)::BIGINT AS buffer_errors,
       (sum(if(kind = 'retry_ok', messages, 0)) OVER w)::BIGINT AS retry_success,
       count(*) FILTER (kind = 'retry_error') OVER w AS retry_errors,
       (sum(CASE WHEN kind IN ('enqueue', 'buffered') THEN messages
                 WHEN kind IN ('publish_ok', 'publish_error', 'ack') THEN -messages
                 ELSE 0 END) OVER w)::BIGINT AS backlog_size
FROM journal WINDOW w AS (PARTITION BY run_id ORDER BY report_at)
