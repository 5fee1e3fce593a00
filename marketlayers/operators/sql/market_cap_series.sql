SELECT ingestion_timestamp, position, name, market_cap / 1e9 AS market_cap_billions
FROM top20
WHERE position <= 10
