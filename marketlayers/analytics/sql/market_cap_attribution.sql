WITH valued AS (FROM closes WHERE market_cap > 0),
paired AS (
    SELECT coalesce(today.day, before.day + 1) AS day, today.market_cap AS cap,
           before.market_cap AS previous_cap,
           before.market_cap * (today.close_price / before.close_price) AS repriced
    FROM valued today FULL JOIN valued before ON before.id = today.id AND before.day = today.day - 1
)
SELECT day,
       sum(previous_cap)::DECIMAL(38, 0) AS previous_total_cap,
       coalesce(sum(repriced - previous_cap), 0) AS price_effect,
       coalesce(sum(cap - repriced), 0) AS supply_effect,
       coalesce(sum(cap) FILTER (previous_cap IS NULL), 0)::DECIMAL(38, 0) AS entered_cap,
       coalesce(sum(previous_cap) FILTER (cap IS NULL), 0)::DECIMAL(38, 0) AS exited_cap,
       sum(cap)::DECIMAL(38, 0) AS total_cap
FROM paired
GROUP BY day
HAVING count(cap) > 0 AND count(previous_cap) > 0
