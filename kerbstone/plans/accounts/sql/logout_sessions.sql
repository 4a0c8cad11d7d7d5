-- uses: presented
WITH decided AS (
    SELECT *, CASE
        WHEN ill_formed THEN 'invalid_input'
        WHEN id IS NULL THEN 'invalid_token'
        WHEN machine_uid <> session_machine THEN 'machine_mismatch'
        ELSE 'logged_out' END AS outcome
    FROM presented WHERE endpoint = 'logout'),
ranked AS (
    SELECT *, outcome = 'logged_out' AND n = min(n) OVER (PARTITION BY session_id, outcome) AS acts
    FROM decided)
SELECT request_id, outcome, if(outcome = 'logged_out', session_id, NULL) AS session_id,
       acts AND session_revoked_at IS NULL AS session_revoked,
       (SELECT count(*) FROM refresh_tokens t
        WHERE acts AND t.session_id = ranked.session_id AND t.revoked_at IS NULL) AS tokens_revoked
FROM ranked
