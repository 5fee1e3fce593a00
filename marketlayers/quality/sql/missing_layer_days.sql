SELECT day,
       count(*) FILTER (layer = 'bronze') AS bronze_files,
       count(*) FILTER (layer = 'silver') AS silver_files,
       count(*) FILTER (layer = 'top20') AS top20_files,
       count(*) FILTER (layer = 'market_stats') AS market_stats_files,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       CASE 0 WHEN bronze_files THEN 'bronze' WHEN silver_files THEN 'silver'
              WHEN top20_files THEN 'top20' WHEN market_stats_files THEN 'market_stats'
       END AS first_missing
FROM (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM data_files
)
LEFT JOIN data_files USING (day)
GROUP BY day
