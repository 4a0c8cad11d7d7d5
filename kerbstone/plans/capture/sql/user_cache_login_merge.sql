-- uses: current_entries, accepted
WITH mentions AS (
    SELECT machine_uid, user_id, email, display_name, created_at, 0 AS n, entry_no AS stored_no,
           nullif(active_id, '') AS active_id
    FROM current_entries
    UNION ALL
    SELECT machine_uid, user_id, typed_email, '', requested_at, n, 0, user_id FROM accepted),
firsts AS (
    SELECT *, user_id IS NOT DISTINCT FROM
        first_value(active_id) OVER (PARTITION BY machine_uid ORDER BY n DESC) AS is_active
    FROM mentions
    QUALIFY row_number() OVER (PARTITION BY machine_uid, user_id ORDER BY n, stored_no) = 1)
SELECT machine_uid, user_id,
       (row_number() OVER (PARTITION BY machine_uid ORDER BY n, stored_no))::INT AS entry_no,
       email, display_name, created_at, is_active
FROM firsts
