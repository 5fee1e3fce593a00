SELECT ingestion_timestamp, id, market_cap / 1e9 AS market_cap_billions FROM silver
