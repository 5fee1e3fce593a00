SELECT lookup_id, asked.symbol, asked_at, id, current_price, observed_at AS quoted_at
FROM (SELECT * REPLACE (make_timestamp(epoch_us(asked_at)) AS asked_at) FROM price_lookups) asked
ASOF LEFT JOIN (
    FROM silver
    QUALIFY row_number() OVER (
        PARTITION BY symbol, observed_at ORDER BY market_cap DESC, id, current_price DESC) = 1
) known ON known.symbol = asked.symbol AND known.observed_at <= asked.asked_at
