SELECT *, coalesce(octet_length(page_bytes), 0)::INT AS got_bytes,
       CASE page_kind WHEN 'physics' THEN 800 WHEN 'graphics' THEN 1588 WHEN 'static' THEN 820
           END AS want_bytes
FROM page_captures
