SELECT q.* EXCLUDE (ingestion_timestamp) REPLACE (
           upper(symbol) AS symbol,
           try_cast(trunc(total_volume) AS BIGINT) AS total_volume,
           updated_at AS last_updated)
FROM response_quotes q LEFT JOIN update_times ON text = q.last_updated
WHERE current_price > 0 AND market_cap IS NOT NULL
