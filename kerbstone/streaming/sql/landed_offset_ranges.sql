-- uses: bronze
SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (SELECT *, msg_offset - row_number() OVER (
          PARTITION BY topic, partition_no ORDER BY msg_offset) AS run FROM bronze)
GROUP BY topic, partition_no, run, msg_offset >> 16
