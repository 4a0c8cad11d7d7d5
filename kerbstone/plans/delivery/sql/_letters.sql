SELECT *, message_id NOT IN (
    SELECT message_id FROM delivery_log WHERE event_kind = 'ack' AND message_id IS NOT NULL
) AS is_pending
FROM delivery_log WHERE event_kind = 'buffered' AND message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY log_id) = 1
