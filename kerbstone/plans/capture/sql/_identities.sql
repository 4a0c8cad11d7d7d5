-- uses: readings
WITH changes AS (
    SELECT * FROM readings WHERE is_readable AND run_id IS NOT NULL
    QUALIFY active IS NOT NULL AND active_id IS DISTINCT FROM
        lag(active_id) OVER (PARTITION BY run_id ORDER BY read_at, file_id))
SELECT file_id, run_id, active.user_id AS usuario_id, active.display_name AS username,
       read_at AS valid_from,
       lead(read_at) OVER (PARTITION BY run_id ORDER BY read_at, file_id) AS valid_to
FROM changes
