SELECT subject[:-7] AS topic, schema_id, schema_text FROM schema_registry
WHERE ends_with(subject, '-value')
QUALIFY schema_version = max(schema_version) OVER (PARTITION BY subject)
