SELECT asked_at::DATE AS day,
       count(*) AS requests,
       count(*) FILTER (age <= 300) AS fresh,
       count(*) FILTER (age > 300) AS stale,
       count(*) FILTER (age IS NULL AND symbol = upper(symbol)) AS unquoted,
       count(*) FILTER (symbol IS NULL OR symbol <> upper(symbol)) AS malformed,
       avg(age) AS mean_age_seconds,
       max(age) AS greatest_age_seconds
FROM (
    SELECT asked.symbol, asked_at, (epoch_us(asked_at) - epoch_us(observed_at)) / 1e6 AS age
    FROM (SELECT symbol, make_timestamp(epoch_us(asked_at)) AS asked_at FROM price_lookups) asked
    ASOF LEFT JOIN silver ON silver.symbol = asked.symbol AND observed_at <= asked_at
)
GROUP BY ALL
