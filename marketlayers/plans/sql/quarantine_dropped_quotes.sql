SELECT *,
       CASE WHEN current_price IS NULL OR isnan(current_price) THEN 'missing_price'
            WHEN market_cap IS NULL THEN 'missing_market_cap'
            WHEN current_price <= 0 THEN 'price_not_positive' END AS reason
FROM bronze_quotes
WHERE reason IS NOT NULL
