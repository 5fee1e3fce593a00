SELECT day, symbol, count(*) OVER (PARTITION BY day, symbol) AS coins,
       id AS leader_id, size AS leader_market_cap,
       lead(id) OVER w AS runner_up_id, lead(size) OVER w AS runner_up_market_cap
FROM (
    SELECT day, upper(symbol) AS symbol, id, max(market_cap) AS size
    FROM usable
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY day, symbol ORDER BY size DESC, id)
QUALIFY row_number() OVER w = 1 AND coins > 1
