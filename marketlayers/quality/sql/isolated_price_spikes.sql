SELECT id, observed_at,
       CASE WHEN price > 2 * previous_price AND price > 2 * next_price THEN 'up'
            WHEN price < previous_price / 2 AND price < next_price / 2 THEN 'down' END AS direction,
       price, previous_price, next_price
FROM (
    SELECT *, lag(price) OVER w AS previous_price, lead(price) OVER w AS next_price
    FROM observations
    WINDOW w AS (PARTITION BY id ORDER BY observed_at)
)
WHERE direction IS NOT NULL
