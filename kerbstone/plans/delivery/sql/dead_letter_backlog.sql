-- uses: letters
SELECT run_id, topic, count(*) AS letters, count(*) FILTER (is_pending) AS pending,
       coalesce(sum(octet_length(payload)) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
       min(logged_at) FILTER (is_pending) AS oldest_pending_at
FROM letters GROUP BY ALL
