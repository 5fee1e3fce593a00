WITH texts AS (
    FROM (SELECT day, id, symbol, name, last_updated, image FROM quotes)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (id, symbol, name, last_updated, image))
),
doubles AS (
    FROM quotes
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        current_price, total_volume, price_change_percentage_24h,
        price_change_percentage_7d_in_currency, circulating_supply))
)
SELECT day, column_name, count(*) AS row_count, count(*) - count(value) AS missing,
       count(DISTINCT value) AS distinct_values, NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value, max(length(value))::INT AS max_length
FROM texts
GROUP BY day, column_name
UNION ALL
SELECT day, column_name, count(*), count(*) - count(value), count(DISTINCT value),
       min(value), max(value), NULL
FROM doubles
GROUP BY day, column_name
UNION ALL
SELECT day, 'market_cap', count(*), count(*) - count(market_cap), count(DISTINCT market_cap),
       min(market_cap), max(market_cap), NULL
FROM quotes
GROUP BY day
