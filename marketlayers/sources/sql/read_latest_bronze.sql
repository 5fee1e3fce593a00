SELECT * EXCLUDE (object_id)
FROM bronze_quotes
WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM bronze_quotes)
