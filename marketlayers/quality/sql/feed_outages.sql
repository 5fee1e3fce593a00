WITH fetches AS (
    SELECT regexp_extract(request_url, '^\w+://([^/:?]+)', 1) AS host, fetched_at,
           bool_and(reason IS NOT NULL) AS failed
    FROM responses
    GROUP BY ALL
)
SELECT bad.host, min(bad.fetched_at) AS started_at, max(bad.fetched_at) AS last_failed_at,
       good.fetched_at AS recovered_at, count(*) AS failed_fetches
FROM (FROM fetches WHERE failed) bad
ASOF LEFT JOIN (FROM fetches WHERE NOT failed) good
    ON good.host = bad.host AND good.fetched_at > bad.fetched_at
GROUP BY bad.host, good.fetched_at
