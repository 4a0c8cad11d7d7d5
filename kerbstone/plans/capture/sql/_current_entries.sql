-- uses: readings
SELECT machine_uid, active_id, unnest(users, recursive := true) FROM (
    SELECT * FROM readings WHERE is_readable AND machine_uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY machine_uid ORDER BY read_at DESC, file_id DESC) = 1)
