-- uses: accepted
SELECT user_id, machine_uid, request_id, requested_at AS logged_in_at,
       requested_at + INTERVAL 720 HOUR AS expires_at
FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM accepted later WHERE later.n > a.n
                  AND (later.user_id = a.user_id OR later.machine_uid = a.machine_uid))
