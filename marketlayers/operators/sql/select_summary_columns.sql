SELECT ingestion_timestamp, name, symbol, current_price, market_cap, total_volume,
       price_change_percentage_24h
FROM silver
