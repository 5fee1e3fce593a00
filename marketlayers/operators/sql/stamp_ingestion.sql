SELECT response_id, id, ingestion_timestamp FROM response_quotes
