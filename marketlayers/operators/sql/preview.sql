FROM bronze_quotes
ORDER BY market_cap DESC, symbol, name, current_price, price_change_percentage_24h, total_volume,
         id, price_change_percentage_7d_in_currency, circulating_supply, last_updated, image,
         ingestion_timestamp, object_id
LIMIT 5
