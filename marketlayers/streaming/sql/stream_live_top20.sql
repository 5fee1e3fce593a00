SELECT (row_number() OVER (ORDER BY market_cap DESC, id))::INT AS position, id,
       upper(symbol) AS symbol,
       round(current_price::VARCHAR::DECIMAL(38, 19), 2)::DOUBLE AS current_price,
       market_cap, observed_at AS quoted_at
FROM (
    FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY observed_at DESC, current_price DESC, market_cap DESC, upper(symbol)) = 1
)
WHERE observed_at >= (SELECT max(observed_at) FROM usable) - INTERVAL 24 HOURS
QUALIFY position <= 20
