-- uses: refreshes
SELECT session_id, count(*) AS reuses, count(DISTINCT id) AS tokens,
       count(*) FILTER (machine_uid <> session_machine) AS from_elsewhere,
       min(requested_at) AS first_at, max(requested_at) AS last_at,
       session_revoked_at IS NULL AND last_at <= session_expires_at AS is_open
FROM refreshes WHERE spent OR (NOT ill_formed AND replaced_by_token_id IS NOT NULL)
GROUP BY session_id, session_revoked_at, session_expires_at
