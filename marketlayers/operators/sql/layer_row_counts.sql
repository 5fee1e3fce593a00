SELECT ingestion_timestamp,
       count(*) AS bronze_rows,
       count(*) FILTER (current_price IS NULL OR market_cap IS NULL) AS incomplete_rows,
       count(market_cap) FILTER (current_price <= 0) AS bad_price_rows,
       count(market_cap) FILTER (current_price > 0) AS silver_rows
FROM quotes
GROUP BY ALL
