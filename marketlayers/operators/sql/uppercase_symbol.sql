SELECT ingestion_timestamp, id, upper(symbol) AS symbol FROM bronze_quotes
