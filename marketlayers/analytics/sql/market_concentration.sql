SELECT day, count(*) AS coins, arg_min(id, cap_rank) AS leader_id,
       max(market_cap / total) AS leader_share,
       sum(market_cap / total) FILTER (cap_rank <= 10) AS top10_share,
       sum(market_cap / total) FILTER (cap_rank <= 20) AS top20_share,
       sum((market_cap / total) ** 2) AS squared_share_sum,
       min(cap_rank) FILTER (100 * held >= 99 * total) AS coins_to_99_percent
FROM (
    SELECT *, sum(market_cap) OVER (PARTITION BY day) AS total,
           sum(market_cap) OVER (PARTITION BY day ORDER BY cap_rank) AS held
    FROM ranked_closes
    WHERE market_cap > 0
)
GROUP BY day
