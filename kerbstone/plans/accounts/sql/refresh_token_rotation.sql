-- uses: refreshes
SELECT request_id, outcome, if(outcome = 'ok', id, NULL) AS token_id,
       if(outcome = 'ok', session_id, NULL) AS session_id,
       if(outcome = 'ok', requested_at + INTERVAL 168 HOUR, NULL) AS new_expires_at
FROM refreshes
