SELECT day, CASE WHEN change_24h > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (PARTITION BY day, side ORDER BY abs(change_24h) DESC, id))::INT AS position,
       id, change_24h, close_price, market_cap
FROM closes
WHERE change_24h <> 0
QUALIFY position <= 10
