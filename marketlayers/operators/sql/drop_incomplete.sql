FROM bronze_quotes WHERE NOT isnan(current_price) AND market_cap IS NOT NULL
