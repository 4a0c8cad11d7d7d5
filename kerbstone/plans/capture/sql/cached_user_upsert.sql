-- uses: readings
WITH writes AS (
    SELECT *, row_number() OVER (ORDER BY read_at, file_id, entry_no) AS n FROM (
        SELECT machine_uid, read_at, file_id, unnest(users, recursive := true)
        FROM readings WHERE is_readable AND machine_uid IS NOT NULL))
SELECT machine_uid, user_id,
       (row_number() OVER (PARTITION BY machine_uid ORDER BY min(n)))::INT AS entry_no,
       last(email ORDER BY n) AS email, last(display_name ORDER BY n) AS display_name,
       last(created_at ORDER BY n) AS created_at, count(*) AS writes
FROM writes GROUP BY machine_uid, user_id
