-- uses: polls
SELECT topic, count(*) FILTER (reason IS NULL) AS consumed,
       sum(if(reason IS NULL, octet_length(msg_value), 0))::BIGINT AS bytes_consumed,
       count(DISTINCT partition_no) FILTER (reason IS NULL) AS partitions_seen,
       count(*) FILTER (reason = 'tombstone') AS tombstones,
       count(*) FILTER (reason <> 'tombstone') AS errors
FROM polls GROUP BY ALL
