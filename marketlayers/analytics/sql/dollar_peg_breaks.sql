WITH watched AS (
    SELECT *, price < 0.98 OR price > 1.02 AS off_peg,
           lead(observed_at) OVER w AS next_at,
           count(*) FILTER (price BETWEEN 0.98 AND 1.02) OVER w AS episode
    FROM observations
    WHERE id IN (
        SELECT id FROM observations GROUP BY id
        HAVING count(*) >= 10
           AND 10 * count(*) FILTER (price BETWEEN 0.99 AND 1.01) >= 7 * count(*))
    WINDOW w AS (PARTITION BY id ORDER BY observed_at)
)
SELECT id, min(observed_at) AS started_at, last(next_at ORDER BY observed_at) AS recovered_at,
       count(*) AS observations, min(price) AS lowest_price, max(price) AS highest_price
FROM watched
WHERE off_peg
GROUP BY id, episode
