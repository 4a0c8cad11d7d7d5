-- uses: requests
SELECT id AS token_id, session_id, user_id, revoked_at, count(*) AS requests,
       max(requested_at) AS last_presented_at
FROM requests JOIN refresh_tokens ON token_hash = sha256(refresh_token)
WHERE endpoint IN ('refresh', 'logout') AND refresh_token <> ''
GROUP BY ALL
