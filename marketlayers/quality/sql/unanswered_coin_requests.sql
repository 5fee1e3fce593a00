WITH asked AS (
    SELECT DISTINCT response_id, fetched_at,
           unnest(string_split(url_decode(regexp_extract(request_url, '[?&]ids=([^&]*)', 1)), ','))
               AS id
    FROM responses
    WHERE reason IS NULL
)
SELECT id, count(*) AS requests, count(*) FILTER (sent IS NULL) AS unanswered,
       max(fetched_at) FILTER (sent) AS last_answered_at,
       max(fetched_at) FILTER (sent IS NULL) AS last_unanswered_at,
       coalesce(last_unanswered_at > last_answered_at, true) AS still_unanswered
FROM asked
LEFT JOIN (SELECT DISTINCT response_id, id, true AS sent FROM response_quotes)
    USING (response_id, id)
WHERE id <> ''
GROUP BY id
HAVING unanswered > 0
