SELECT lag(observed_at) OVER w AS gap_start, observed_at AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       lag(size) OVER w AS rows_before, size AS rows_after
FROM (SELECT observed_at, count(*) AS size FROM quotes GROUP BY ALL)
WINDOW w AS (ORDER BY observed_at)
QUALIFY gap_seconds > 3600
