SELECT btc_price, eth_price, coalesce(gainers, '0 / 0') AS gainers, avg_change
FROM (SELECT max(ingestion_timestamp) AS ingestion_timestamp FROM bronze_quotes)
LEFT JOIN headline_texts USING (ingestion_timestamp)
