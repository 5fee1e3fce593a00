SELECT v.id, v.day, v.volume, median(past.volume) AS usual_volume, count(*)::INT AS history_days,
       v.volume / usual_volume AS surge_ratio
FROM volumes v JOIN volumes past ON past.id = v.id AND past.day BETWEEN v.day - 30 AND v.day - 1
GROUP BY v.id, v.day, v.volume
HAVING history_days >= 10 AND v.volume >= 5 * usual_volume
