SELECT * EXCLUDE (observed_at, day), ingestion_timestamp || '+00:00' AS silver_processed_at
FROM silver
