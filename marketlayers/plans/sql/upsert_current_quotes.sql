SELECT id, quoted_at, current_price, market_cap,
       CASE WHEN NOT bool_or(from_bronze) OVER (PARTITION BY id) THEN 'inserted'
            WHEN from_bronze THEN 'kept'
            ELSE 'updated' END AS outcome
FROM (
    SELECT id, observed_at AS quoted_at, current_price, market_cap, true AS from_bronze FROM usable
    UNION ALL
    SELECT id, fetched_at, current_price, market_cap, false
    FROM response_quotes
    WHERE current_price > 0 AND market_cap IS NOT NULL AND id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY quoted_at DESC, current_price DESC, market_cap DESC, from_bronze DESC) = 1
