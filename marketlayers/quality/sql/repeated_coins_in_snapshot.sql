SELECT ingestion_timestamp, id, count(*) AS copies,
       count(DISTINCT (symbol, name, current_price, market_cap, total_volume,
                       price_change_percentage_24h, price_change_percentage_7d_in_currency,
                       circulating_supply, last_updated, image)) AS variants,
       min(current_price) FILTER (NOT isnan(current_price)) AS lowest_price,
       max(current_price) FILTER (NOT isnan(current_price)) AS highest_price
FROM bronze_quotes
WHERE id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
