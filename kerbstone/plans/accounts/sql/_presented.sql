-- uses: requests, token_records
SELECT *, refresh_token = '' OR strlen(machine_uid) NOT BETWEEN 1 AND 255 AS ill_formed
FROM requests LEFT JOIN token_records ON token_hash = sha256(refresh_token)
