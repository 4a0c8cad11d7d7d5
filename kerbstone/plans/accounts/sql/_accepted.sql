-- uses: logins
SELECT * FROM logins WHERE outcome = 'ok'
