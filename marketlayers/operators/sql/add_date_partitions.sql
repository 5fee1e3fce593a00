SELECT ingestion_timestamp, id,
       strftime(observed_at, '%Y') AS year,
       strftime(observed_at, '%m') AS month,
       strftime(observed_at, '%d') AS day,
       strftime(observed_at, '%Y%m%dT%H%M%S') AS snapshot_id
FROM quotes
