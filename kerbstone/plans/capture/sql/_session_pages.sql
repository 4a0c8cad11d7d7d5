-- uses: sized_pages
WITH unpacked AS (
    SELECT *, ('0x' || h[7:8] || h[5:6] || h[3:4] || h[1:2])::BIGINT AS word,
           row_number() OVER (
               ORDER BY captured_at, list_position(['physics', 'graphics', 'static'], page_kind),
                        capture_id) AS n
    FROM (SELECT *, hex(page_bytes) AS h FROM sized_pages WHERE got_bytes = want_bytes)),
counted AS (
    SELECT *, CASE WHEN page_kind <> 'static'
                   THEN if(word > 2147483647, word - 4294967296, word)::INT END AS packet_id
    FROM unpacked),
compared AS (
    SELECT *, page_kind = 'physics' AND packet_id < lag(packet_id, 1, 0) OVER (
        PARTITION BY run_id, page_kind ORDER BY n) AS resets
    FROM counted)
SELECT capture_id, run_id, captured_at, page_kind, packet_id, n,
       count(*) FILTER (resets) OVER (PARTITION BY run_id ORDER BY n) AS session_ordinal
FROM compared
