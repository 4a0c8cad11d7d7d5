-- uses: sized_pages
SELECT capture_id, run_id, page_kind,
       if(want_bytes IS NULL, 'unknown_kind', 'invalid_size') AS reason, got_bytes, want_bytes
FROM sized_pages WHERE got_bytes IS DISTINCT FROM want_bytes
