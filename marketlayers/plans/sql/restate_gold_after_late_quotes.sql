SELECT ingestion_timestamp,
       count(id) AS total_coins,
       try_cast(sum(market_cap) AS BIGINT) AS total_market_cap,
       avg(price_change_percentage_24h) AS avg_24h_change,
       max(current_price) AS highest_price,
       min(current_price) AS lowest_price,
       coalesce(any_value(before.total_coins), 0) AS previous_total_coins,
       any_value(before.total_market_cap) AS previous_total_market_cap
FROM (SELECT DISTINCT ingestion_timestamp FROM winning_deliveries)
LEFT JOIN revised_silver USING (ingestion_timestamp)
LEFT JOIN snapshot_stats before USING (ingestion_timestamp)
GROUP BY ingestion_timestamp
