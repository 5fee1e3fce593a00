SELECT * EXCLUDE (ingestion_timestamp)
FROM top20
WHERE ingestion_timestamp = (
    SELECT ingestion_timestamp
    FROM lake_objects JOIN bronze_quotes USING (object_id)
    WHERE starts_with(object_key, 'bronze/')
    ORDER BY last_modified DESC, object_key, ingestion_timestamp DESC
    LIMIT 1)
