-- uses: session_pages, identities
SELECT p.*, 'telemetry.' || page_kind || '.v1' AS topic, usuario_id, username
FROM session_pages p JOIN identities i ON i.run_id = p.run_id AND valid_from <= captured_at
    AND (valid_to IS NULL OR captured_at < valid_to)
