SELECT ingestion_timestamp, response_id,
       (row_number() OVER (
           PARTITION BY response_id
           ORDER BY market_cap DESC, upper(q.symbol), name, q.current_price,
                    q.price_change_percentage_24h, volume))::INT AS position,
       name, upper(q.symbol) AS symbol,
       round(q.current_price::VARCHAR::DECIMAL(38, 19), 2)::DOUBLE AS current_price,
       market_cap, volume AS total_volume,
       round(q.price_change_percentage_24h::VARCHAR::DECIMAL(38, 19), 2)::DOUBLE
           AS price_change_percentage_24h
FROM (SELECT *, try_cast(trunc(total_volume) AS BIGINT) AS volume FROM response_quotes) q
WHERE q.current_price > 0 AND market_cap IS NOT NULL
QUALIFY position <= 20
