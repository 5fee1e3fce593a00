SELECT ingestion_timestamp, name AS "Name", symbol AS "Symbol", price_usd AS "Price (USD)",
       market_cap_usd AS "Market Cap", change_24h AS "24h Change %"
FROM table_cells
