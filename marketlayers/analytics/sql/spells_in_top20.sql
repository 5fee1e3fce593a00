WITH members AS (
    SELECT *, dense_rank() OVER (ORDER BY day) AS market_day FROM ranked_closes QUALIFY cap_rank <= 20
)
SELECT id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS market_days,
       min(cap_rank)::INT AS best_rank, max(day) = (SELECT max(day) FROM closes) AS is_current
FROM (SELECT *, market_day - row_number() OVER (PARTITION BY id ORDER BY day) AS spell FROM members)
GROUP BY id, spell
