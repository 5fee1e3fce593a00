SELECT * EXCLUDE (object_id),
       ingestion_timestamp[1:4] AS year,
       ingestion_timestamp[6:7] AS month,
       ingestion_timestamp[9:10] AS day
FROM bronze_quotes
