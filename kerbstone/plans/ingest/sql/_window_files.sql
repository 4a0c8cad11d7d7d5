SELECT file_id, file_name, try_cast(file_text AS JSON) AS doc,
       json_extract(doc, '$.records[*]') AS items
FROM stored_files WHERE file_kind = 'failed_window'
