WITH listed AS (
    SELECT id, unnest(generate_series(
        min(day), least(max(day) + 3, (SELECT max(day) FROM closes)), INTERVAL 1 DAY))::DATE AS day
    FROM closes
    GROUP BY id
)
SELECT listed.day,
       count(*) AS listed_coins,
       count(*) FILTER (closes.day = listed.day) AS quoted_coins,
       max(listed.day - closes.day)::INT AS longest_silence_days,
       quoted_coins / listed_coins AS coverage
FROM listed ASOF JOIN closes ON closes.id = listed.id AND closes.day <= listed.day
GROUP BY listed.day
