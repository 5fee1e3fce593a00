SELECT ingestion_timestamp, name, symbol,
       round(current_price::VARCHAR::DECIMAL(38, 19), 2)::DOUBLE AS current_price,
       market_cap, total_volume,
       round(price_change_percentage_24h::VARCHAR::DECIMAL(38, 19), 2)::DOUBLE
           AS price_change_percentage_24h
FROM silver
