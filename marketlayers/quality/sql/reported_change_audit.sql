WITH kept AS (
    SELECT id, observed_at, current_price AS price, price_change_percentage_24h AS change
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY price DESC, change DESC) = 1
)
SELECT q.id, q.observed_at, b.observed_at AS baseline_at, q.change AS reported_change,
       100 * (q.price / b.price - 1) AS computed_change,
       abs(reported_change - computed_change) > 1 AS disagrees
FROM kept q
JOIN kept b ON b.id = q.id
 AND b.observed_at BETWEEN q.observed_at - INTERVAL 25 HOURS AND q.observed_at - INTERVAL 23 HOURS
WHERE q.change IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY q.id, q.observed_at
    ORDER BY abs(epoch_us(q.observed_at - INTERVAL 24 HOURS) - epoch_us(b.observed_at)),
             b.observed_at) = 1
