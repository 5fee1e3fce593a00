-- For days that fit into one file.
SELECT day, count(*) AS row_count, count(DISTINCT ingestion_timestamp) AS snapshots,
       count(DISTINCT object_id) AS source_files,
       sum(market_cap)::DECIMAL(38, 0) AS market_cap_sum, 1::BIGINT AS files_written
FROM quotes
GROUP BY day
