SELECT rule_name, bad_value, count(*) AS row_count FROM (
    SELECT 'active_per_user', user_id FROM auth_sessions WHERE revoked_at IS NULL
    UNION ALL SELECT 'active_per_machine', machine_id FROM auth_sessions WHERE revoked_at IS NULL
    UNION ALL SELECT 'unique_email', email FROM app_users
    UNION ALL SELECT 'unique_machine_uid', machine_uid FROM machines
    UNION ALL SELECT 'unique_token_hash', token_hash FROM refresh_tokens
) held(rule_name, bad_value) GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT rule_name, bad_value, count(*) FROM (
    SELECT 'session_user', user_id FROM auth_sessions
    WHERE user_id NOT IN (SELECT id FROM app_users)
    UNION ALL SELECT 'session_machine', machine_id FROM auth_sessions
    WHERE machine_id NOT IN (SELECT id FROM machines)
    UNION ALL SELECT 'token_session', session_id FROM refresh_tokens
    WHERE session_id NOT IN (SELECT id FROM auth_sessions)
    UNION ALL SELECT 'token_user', user_id FROM refresh_tokens
    WHERE user_id NOT IN (SELECT id FROM app_users)
    UNION ALL SELECT 'token_successor', replaced_by_token_id FROM refresh_tokens
    WHERE replaced_by_token_id NOT IN (SELECT id FROM refresh_tokens)
) dangling(rule_name, bad_value) GROUP BY ALL
