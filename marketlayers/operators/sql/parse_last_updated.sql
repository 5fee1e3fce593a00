SELECT ingestion_timestamp, id, updated_at AS last_updated
FROM bronze_quotes LEFT JOIN update_times ON text = bronze_quotes.last_updated
