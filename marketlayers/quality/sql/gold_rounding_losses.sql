SELECT symbol,
       count(*) AS published,
       count(*) FILTER (error > 0.001) AS distorted,
       count(*) FILTER (shown = 0) AS shown_as_zero,
       max(error) AS worst_error,
       min(current_price) AS lowest_price
FROM (
    SELECT symbol, current_price,
           round(current_price::VARCHAR::DECIMAL(38, 19), 2)::DOUBLE AS shown,
           abs(shown - current_price) / current_price AS error
    FROM unrounded_top20
)
GROUP BY symbol
HAVING distorted > 0
