-- uses: logins
SELECT request_id, email, machine_uid, outcome, user_id FROM logins
