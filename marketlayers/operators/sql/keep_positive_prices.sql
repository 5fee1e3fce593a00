FROM bronze_quotes WHERE current_price > 0 AND NOT isnan(current_price)
