SELECT DISTINCT id, updated_at, current_price
FROM usable JOIN update_times ON text = last_updated
WHERE updated_at BETWEEN observed_at - INTERVAL 24 HOURS AND observed_at + INTERVAL 24 HOURS
