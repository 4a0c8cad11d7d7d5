-- uses: letters
WITH waits AS (
    SELECT *, (SELECT epoch_us(min(a.logged_at)) FROM delivery_log a
               WHERE a.event_kind = 'ack' AND a.message_id = l.message_id)
              - epoch_us(logged_at) AS micros
    FROM letters l)
SELECT topic, logged_at::DATE AS buffered_date, count(*) AS letters,
       count(*) FILTER (NOT is_pending) AS recovered, avg(micros / 1000) AS mean_wait_ms,
       max(micros / 1000) AS max_wait_ms
FROM waits GROUP BY ALL
