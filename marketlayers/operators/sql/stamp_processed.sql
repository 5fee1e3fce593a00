SELECT ingestion_timestamp, id, ingestion_timestamp || '+00:00' AS silver_processed_at
FROM bronze_quotes
