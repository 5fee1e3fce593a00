SELECT *, lag(observed_at) OVER w AS previous_at, lag(price) OVER w AS previous_price,
       price / previous_price AS ratio
FROM observations
WINDOW w AS (PARTITION BY id ORDER BY observed_at)
QUALIFY ratio >= 1.1 OR ratio <= 0.9
