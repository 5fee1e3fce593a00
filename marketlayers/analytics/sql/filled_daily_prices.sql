SELECT days.id, days.day, close_price, market_cap, (days.day - closes.day)::INT AS days_stale
FROM (
    SELECT id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM closes
    GROUP BY id
) days
ASOF JOIN closes ON closes.id = days.id AND closes.day <= days.day
