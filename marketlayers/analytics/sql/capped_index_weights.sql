-- Each pass caps the coins that are over the limit and spreads what is left over the others.
WITH RECURSIVE valued AS MATERIALIZED (
    SELECT day, id, market_cap, market_cap / sum(market_cap) OVER (PARTITION BY day) AS raw_weight,
           count(*) OVER (PARTITION BY day) AS coins
    FROM closes
    WHERE market_cap > 0
),
passes AS (
    SELECT DISTINCT day, 0 AS pass, 1::DOUBLE AS k FROM valued
    UNION ALL
    SELECT day, pass + 1,
           (1 - 0.1::DOUBLE * count(*) FILTER (k * raw_weight > 0.1))
               / sum(raw_weight) FILTER (k * raw_weight <= 0.1)
    FROM passes JOIN valued USING (day)
    WHERE pass < 10
    GROUP BY day, pass
)
SELECT day, id, raw_weight,
       CASE WHEN coins <= 10 THEN 1 / coins ELSE least(0.1, k * raw_weight) END AS weight
FROM valued JOIN passes USING (day)
WHERE pass = 10
