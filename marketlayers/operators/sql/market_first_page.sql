SELECT ingestion_timestamp,
       (row_number() OVER (
           PARTITION BY ingestion_timestamp
           ORDER BY market_cap DESC, symbol, name, id))::INT AS position,
       id, symbol, name, market_cap
FROM bronze_quotes
QUALIFY position <= 100
