SELECT *, lower(replace(typed_email, 'İ', 'i')) AS email,
       row_number() OVER (ORDER BY requested_at, request_id) AS n
FROM (
    SELECT DISTINCT request_id, requested_at, endpoint, password_bytes, password_hash,
           regexp_replace(
               coalesce(COLUMNS(['typed_email', 'display_name', 'machine_uid', 'device_name',
                                 'refresh_token']), ''),
               '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM (SELECT *, email AS typed_email FROM auth_requests))
