SELECT ingestion_timestamp, gainers, top_rows AS total FROM headline_numbers
