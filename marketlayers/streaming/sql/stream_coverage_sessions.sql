WITH seen AS (
    SELECT *, observed_at > lag(observed_at) OVER (PARTITION BY id ORDER BY observed_at)
                            + INTERVAL 36 HOURS AS after_gap
    FROM observations
)
SELECT id, min(observed_at) AS started_at, max(observed_at) AS last_seen_at, count(*) AS snapshots,
       max(observed_at) >= (SELECT max(observed_at) FROM seen) - INTERVAL 36 HOURS AS is_open
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id ORDER BY observed_at) AS session
    FROM seen
)
GROUP BY id, session
