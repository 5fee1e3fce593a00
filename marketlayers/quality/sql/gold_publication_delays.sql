SELECT day, count(*) AS bronze_files, count(*) - count(wait) AS waiting_files,
       avg(wait) AS mean_wait_seconds, max(wait) AS longest_wait_seconds
FROM (
    SELECT bronze.day, (epoch_us(gold.last_modified) - epoch_us(bronze.last_modified)) / 1e6 AS wait
    FROM (FROM data_files WHERE layer = 'bronze') bronze
    ASOF LEFT JOIN (FROM data_files WHERE layer = 'top20') gold
        ON gold.last_modified > bronze.last_modified
)
GROUP BY day
