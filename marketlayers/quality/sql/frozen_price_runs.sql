SELECT id, min(observed_at) AS started_at, max(observed_at) AS ended_at, price,
       count(*) AS observations, bool_or(is_last) AS is_ongoing
FROM (
    SELECT *, observed_at = max(observed_at) OVER (PARTITION BY id) AS is_last,
           row_number() OVER (PARTITION BY id ORDER BY observed_at)
               - row_number() OVER (PARTITION BY id, price ORDER BY observed_at) AS run
    FROM observations
)
GROUP BY id, price, run
HAVING count(*) >= 3 AND ended_at >= started_at + INTERVAL 48 HOURS
