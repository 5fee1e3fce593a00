SELECT ingestion_timestamp, position, symbol, price_change_percentage_24h FROM top20
