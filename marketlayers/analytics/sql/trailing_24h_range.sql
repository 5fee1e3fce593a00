SELECT id, observed_at, price,
       max(price) OVER recent AS high_24h, min(price) OVER recent AS low_24h,
       count(*) OVER recent AS observations_24h,
       coalesce(price > max(price) OVER earlier, true) AS is_record_high
FROM observations
WINDOW recent AS (PARTITION BY id ORDER BY epoch_us(observed_at) RANGE 86399999999 PRECEDING),
       earlier AS (PARTITION BY id ORDER BY observed_at
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
