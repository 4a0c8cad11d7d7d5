SELECT * FROM schema_registry WHERE ends_with(subject, '-value')
QUALIFY row_number() OVER (PARTITION BY schema_id ORDER BY subject, schema_version) = 1
