SELECT day,
       (SELECT count(*) FROM silver WHERE silver.day = days.day) AS silver_rows,
       (SELECT count(*) FROM top20 WHERE ingestion_timestamp[1:10]::DATE = day) AS top20_rows,
       market_stats_rows,
       (SELECT sum(market_cap)::DECIMAL(38, 0) FROM top20
        WHERE ingestion_timestamp[1:10]::DATE = day) AS top20_market_cap
FROM (SELECT day, count(DISTINCT observed_at) AS market_stats_rows FROM quotes GROUP BY day) days
