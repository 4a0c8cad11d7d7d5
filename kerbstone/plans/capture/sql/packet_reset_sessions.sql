-- uses: session_pages
SELECT run_id, session_ordinal, min(captured_at) AS started_at, max(captured_at) AS ended_at,
       count(*) FILTER (page_kind = 'physics') AS physics_pages,
       count(*) FILTER (page_kind = 'graphics') AS graphics_pages,
       count(*) FILTER (page_kind = 'static') AS static_pages,
       first(packet_id ORDER BY n) FILTER (page_kind = 'physics') AS first_packet,
       last(packet_id ORDER BY n) FILTER (page_kind = 'physics') AS last_packet
FROM session_pages GROUP BY ALL
