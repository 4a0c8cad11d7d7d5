-- uses: identities
SELECT * FROM identities
