WITH texts AS (
    SELECT *, try_cast(coalesce(nullif(file_text, ''), '{}') AS JSON) AS doc
    FROM stored_files WHERE file_kind = 'user_cache'),
listed AS (SELECT *, json_extract(doc, '$.users[*]') AS entries FROM texts),
parsed AS (
    SELECT file_id, read_at, run_id, machine_uid, coalesce(
               json_type(doc) = 'OBJECT'
               AND coalesce(json_type(doc, '$.users'), 'NULL') IN ('ARRAY', 'NULL')
               AND coalesce(json_type(doc, '$.active_user_id'), 'NULL') IN ('VARCHAR', 'NULL')
               AND len(list_filter(entries, lambda e: json_type(e) <> 'OBJECT'
                   OR NOT list_has_all(['VARCHAR', 'NULL'],
                                       json_type(e, ['$.id', '$.email', '$.display_name']))
                   OR ((e ->> 'created_at') IS NOT NULL
                       AND try_cast(e ->> 'created_at' AS TIMESTAMPTZ) IS NULL))) = 0,
               false) AS is_readable,
           coalesce(doc ->> 'active_user_id', '') AS active_id,
           list_transform(entries, lambda e, i: {
               entry_no: i::INT, user_id: coalesce(e ->> 'id', ''),
               email: coalesce(e ->> 'email', ''), display_name: coalesce(e ->> 'display_name', ''),
               created_at: try_cast(e ->> 'created_at' AS TIMESTAMPTZ)}) AS users
    FROM listed)
SELECT *, list_filter(users, lambda u: u.user_id = active_id AND active_id <> '')[1] AS active
FROM parsed
