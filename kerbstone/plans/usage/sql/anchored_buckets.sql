-- uses: buckets
SELECT * FROM buckets
