-- uses: polls
WITH offsets AS (
    SELECT topic, partition_no, msg_offset, count(*) AS polled, bool_or(reason IS NULL) AS readable,
           coalesce(msg_offset - 1 - lag(msg_offset) OVER (
               PARTITION BY topic, partition_no ORDER BY msg_offset), 0) AS gap
    FROM polls GROUP BY topic, partition_no, msg_offset)
SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS messages, (sum(polled) - count(*))::BIGINT AS rereads,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets,
       max(gap) AS largest_gap, max(msg_offset) FILTER (readable) AS last_consumed_offset
FROM offsets GROUP BY ALL
