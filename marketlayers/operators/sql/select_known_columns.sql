SELECT * EXCLUDE (ingestion_timestamp, object_id) FROM bronze_quotes
