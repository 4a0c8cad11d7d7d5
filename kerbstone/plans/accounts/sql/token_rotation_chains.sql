-- Walks backwards from the ends of the chains; what is never reached leads into a loop.
WITH RECURSIVE chains AS (
    SELECT id, id AS last_token_id, 0::BIGINT AS hops, CASE
        WHEN replaced_by_token_id IS NOT NULL THEN 'broken'
        WHEN revoked_at IS NOT NULL THEN 'revoked' ELSE 'open' END AS state
    FROM refresh_tokens
    WHERE replaced_by_token_id IS NULL
       OR replaced_by_token_id NOT IN (SELECT id FROM refresh_tokens)
    UNION ALL
    SELECT t.id, last_token_id, hops + 1, state
    FROM chains JOIN refresh_tokens t ON t.replaced_by_token_id = chains.id)
SELECT id AS token_id, last_token_id, hops, coalesce(state, 'loop') AS chain_state
FROM refresh_tokens LEFT JOIN chains USING (id)
