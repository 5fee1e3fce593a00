SELECT response_id, fetched_at,
       count(*) AS bronze_rows,
       count(*) FILTER (kept) AS silver_rows,
       least(count(*) FILTER (kept), 20) AS top20_rows,
       count(id) FILTER (kept) AS total_coins,
       try_cast(sum(market_cap) FILTER (kept) AS BIGINT) AS total_market_cap,
       avg(price_change_percentage_24h) FILTER (kept) AS avg_24h_change,
       max(current_price) FILTER (kept) AS highest_price,
       min(current_price) FILTER (kept) AS lowest_price
FROM (SELECT *, current_price > 0 AND market_cap IS NOT NULL AS kept FROM response_quotes)
GROUP BY ALL
