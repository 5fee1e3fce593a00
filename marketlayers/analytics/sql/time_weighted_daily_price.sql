WITH held AS (
    SELECT *, lead(observed_at) OVER (PARTITION BY id ORDER BY observed_at) AS next_at
    FROM observations
    QUALIFY next_at IS NOT NULL
),
parts AS (
    SELECT id, day, price,
           epoch_us(least(next_at, observed_at + INTERVAL 24 HOURS, (day + 1)::TIMESTAMP))
               - epoch_us(greatest(observed_at, day::TIMESTAMP)) AS micros
    FROM (SELECT *, observed_at::DATE + unnest([0, 1]) AS day FROM held)
)
SELECT id, day, sum(price * micros) / sum(micros) AS average_price,
       sum(micros) / 1e6 AS covered_seconds
FROM parts
WHERE micros > 0
GROUP BY ALL
