WITH troughs AS (
    SELECT *, 1 - price / peak AS drawdown
    FROM (SELECT *, max(price) OVER (PARTITION BY id ORDER BY observed_at) AS peak FROM observations)
    WHERE price < peak
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY drawdown DESC, observed_at) = 1
)
SELECT id, coalesce(drawdown, 0) AS max_drawdown,
       min(o.observed_at) FILTER (o.price = peak) AS peak_at, peak AS peak_price,
       t.observed_at AS trough_at, t.price AS trough_price,
       min(o.observed_at) FILTER (o.observed_at > t.observed_at AND o.price >= peak) AS recovered_at
FROM observations o LEFT JOIN troughs t USING (id)
GROUP BY id, drawdown, peak, t.observed_at, t.price
