SELECT id, date_trunc('hour', updated_at) AS hour_start,
       arg_min(price, updated_at) AS open_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, updated_at) AS close_price, count(*) AS updates
FROM (
    SELECT id, updated_at, max(current_price) AS price
    FROM usable JOIN update_times ON text = last_updated
    WHERE updated_at BETWEEN observed_at - INTERVAL 2 HOURS AND observed_at + INTERVAL 2 HOURS
    GROUP BY ALL
)
GROUP BY ALL
