SELECT position, name, symbol, price_usd, market_cap_usd, change_24h
FROM table_cells
WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM bronze_quotes)
