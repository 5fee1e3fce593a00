SELECT ingestion_timestamp, id, current_price, market_cap, price_change_percentage_24h
FROM usable
QUALIFY row_number() OVER (
    PARTITION BY id, day
    ORDER BY observed_at DESC, current_price DESC, market_cap DESC,
             price_change_percentage_24h DESC) = 1
