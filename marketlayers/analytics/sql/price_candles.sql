SELECT id, grain, date_trunc(grain, observed_at)::DATE AS period_start,
       arg_min(price, observed_at) AS open_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, observed_at) AS close_price,
       count(*) AS observations
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM observations)
GROUP BY ALL
