WITH market AS (
    SELECT day, sum(log_return * previous_cap) / sum(previous_cap) AS market_return
    FROM daily_returns
    WHERE previous_cap > 0
    GROUP BY day
)
SELECT id, count(*)::INT AS return_days,
       CASE WHEN count(DISTINCT market_return) > 1
            THEN regr_slope(log_return, market_return) END AS beta,
       CASE WHEN count(DISTINCT market_return) > 1 AND count(DISTINCT log_return) > 1
            THEN corr(log_return, market_return) END AS correlation
FROM daily_returns JOIN market USING (day)
GROUP BY id
HAVING count(*) >= 20
