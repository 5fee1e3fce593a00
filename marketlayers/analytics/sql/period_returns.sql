SELECT c.id, c.day, c.close_price,
       100 * (c.close_price / d1.close_price - 1) AS change_1d,
       100 * (c.close_price / d7.close_price - 1) AS change_7d,
       100 * (c.close_price / d30.close_price - 1) AS change_30d
FROM closes c
LEFT JOIN closes d1 ON d1.id = c.id AND d1.day = c.day - 1
LEFT JOIN closes d7 ON d7.id = c.id AND d7.day = c.day - 7
LEFT JOIN closes d30 ON d30.id = c.id AND d30.day = c.day - 30
