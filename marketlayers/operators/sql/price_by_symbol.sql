SELECT ingestion_timestamp, symbol, current_price
FROM top20
WHERE symbol IN ('BTC', 'ETH')
QUALIFY row_number() OVER (PARTITION BY ingestion_timestamp, symbol ORDER BY position) = 1
