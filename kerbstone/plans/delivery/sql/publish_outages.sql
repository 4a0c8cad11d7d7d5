WITH attempts AS (
    SELECT *, count(*) FILTER (event_kind = 'publish_ok') OVER w AS successes,
           lead(logged_at) OVER w AS next_at
    FROM (SELECT DISTINCT * FROM delivery_log WHERE event_kind IN ('publish_ok', 'publish_error'))
    WINDOW w AS (PARTITION BY run_id, topic ORDER BY logged_at, log_id))
SELECT first(log_id ORDER BY logged_at, log_id) AS first_log_id, run_id, topic,
       min(logged_at) AS started_at, last(next_at ORDER BY logged_at, log_id) AS recovered_at,
       count(*) AS failed_batches, sum(messages)::BIGINT AS failed_messages
FROM attempts WHERE event_kind = 'publish_error' GROUP BY run_id, topic, successes
