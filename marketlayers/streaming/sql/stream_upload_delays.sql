SELECT DISTINCT object_id, ingestion_timestamp, object_key,
       make_timestamp(epoch_us(o.last_modified)) AS last_modified,
       (epoch_us(o.last_modified) - epoch_us(observed_at)) / 1e6 AS delay_seconds
FROM quotes JOIN lake_objects o USING (object_id)
WHERE delay_seconds > 300 AND delay_seconds <= 7 * 86400
