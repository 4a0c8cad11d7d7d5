-- uses: samples
WITH codes AS (
    SELECT session_id, event_time, record_id, graphics.CompletedLaps AS lap_no,
           unnest(['flag', 'penalty']) AS kind, unnest([graphics.Flag, graphics.Penalty]) AS code
    FROM samples),
numbered AS (
    SELECT *, row_number() OVER w AS n, lead(event_time) OVER w AS next_time,
           row_number() OVER (PARTITION BY session_id, kind, code
                              ORDER BY event_time, record_id) AS n_of_code
    FROM codes WHERE code IS NOT NULL
    WINDOW w AS (PARTITION BY session_id, kind ORDER BY event_time, record_id))
SELECT first(record_id ORDER BY n) AS first_record_id, kind, session_id, code,
       min(event_time) AS start_time, last(next_time ORDER BY n) AS end_time,
       first(lap_no ORDER BY n) AS lap_no, count(*) AS samples
FROM numbered WHERE code <> 0 GROUP BY session_id, kind, code, n - n_of_code
