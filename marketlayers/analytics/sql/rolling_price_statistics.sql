SELECT c.id, c.day, c.close_price,
       avg(past.close_price) FILTER (past.day > c.day - 7) AS average_7d,
       avg(past.close_price) AS average_30d,
       count(log_return)::INT AS returns_30d,
       stddev_samp(log_return) * sqrt(365) AS volatility_30d
FROM closes c
JOIN closes past ON past.id = c.id AND past.day BETWEEN c.day - 29 AND c.day
LEFT JOIN daily_returns r ON r.id = past.id AND r.day = past.day
GROUP BY c.id, c.day, c.close_price
