SELECT day, count(*) AS coins, sum(market_cap)::DECIMAL(38, 0) AS total_market_cap,
       count(*) FILTER (change_24h >= 0.005) AS gainers,
       count(*) FILTER (change_24h <= -0.005) AS losers,
       avg(change_24h) AS avg_change, median(change_24h) AS median_change,
       sum(change_24h * market_cap) FILTER (market_cap > 0)
           / sum(market_cap) FILTER (market_cap > 0 AND change_24h IS NOT NULL) AS weighted_change
FROM closes
GROUP BY day
