-- uses: accepted
WITH seen AS (
    SELECT machine_uid, last(device_name ORDER BY n) FILTER (device_name <> '') AS new_name,
           min(requested_at) AS first_login, max(requested_at) AS last_login
    FROM accepted GROUP BY ALL)
SELECT machine_uid, id IS NULL AS is_new, coalesce(new_name, device_name) AS device_name,
       coalesce(created_at, first_login) AS created_at,
       coalesce(last_login, last_seen_at) AS last_seen_at
FROM machines FULL JOIN seen USING (machine_uid)
