-- uses: window_files
WITH records AS (
    SELECT file_id, file_name, doc ->> 'topic' AS topic, generate_subscripts(items, 1) AS n,
           json_keys(unnest(items)) AS names,
           [if(t IN ('BIGINT', 'UBIGINT'), 'DOUBLE', t) FOR t IN json_type(unnest(items), '$.*')]
               AS kinds
    FROM window_files
    WHERE json_type(doc, '$.topic') = 'VARCHAR'
      AND list_has_all(['OBJECT'], json_type(doc, '$.records[*]'))),
compared AS (
    SELECT *, first_value(names) OVER w AS frozen_names, first_value(kinds) OVER w AS frozen_kinds
    FROM records WINDOW w AS (PARTITION BY topic ORDER BY file_name, file_id, n))
SELECT file_id, topic,
       if(bool_or(len(list_filter(names, lambda k, i: k <> 'payload' AND kinds[i] <> 'NULL'
              AND kinds[i] <> frozen_kinds[list_position(frozen_names, k)])) > 0),
          'conflict', 'written') AS status,
       count(*) AS records,
       sum(len(names) - len(list_intersect(names, frozen_names)))::BIGINT AS dropped_values,
       sum(len(frozen_names) - len(list_intersect(names, frozen_names)))::BIGINT AS filled_nulls
FROM compared GROUP BY file_id, topic
