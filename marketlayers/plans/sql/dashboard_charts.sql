SELECT 'market_cap_billions' AS chart, position, name AS label, market_cap / 1e9 AS bar_value
FROM latest_top20
WHERE position <= 10
UNION ALL
SELECT 'change_24h', position, symbol, price_change_percentage_24h FROM latest_top20
