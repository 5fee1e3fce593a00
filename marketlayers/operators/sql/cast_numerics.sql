SELECT * REPLACE (
    (SELECT as_double FROM numbers WHERE text = current_price) AS current_price,
    (SELECT as_long FROM numbers WHERE text = market_cap) AS market_cap,
    (SELECT as_long FROM numbers WHERE text = total_volume) AS total_volume,
    (SELECT as_double FROM numbers WHERE text = price_change_percentage_24h)
        AS price_change_percentage_24h)
FROM text_quotes
