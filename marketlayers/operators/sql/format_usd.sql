SELECT ingestion_timestamp, position, headline_price, price_usd, market_cap_usd FROM table_cells
