WITH days AS (
    SELECT id, day, current_price AS close_price, circulating_supply AS supply
    FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY id, day ORDER BY observed_at DESC, current_price DESC, supply DESC) = 1
),
steps AS (
    SELECT id, day, close_price / lag(close_price) OVER (PARTITION BY id ORDER BY day) AS step
    FROM days
),
jumps AS (
    SELECT id, day, lag(day) OVER w AS known_on, supply / lag(supply) OVER w AS factor
    FROM days
    WHERE supply > 0
    WINDOW w AS (PARTITION BY id ORDER BY day)
    QUALIFY greatest(factor, 1 / factor) >= 2
),
dated AS (
    SELECT id, steps.day, factor, greatest(factor * step, 1 / (factor * step)) AS misfit
    FROM jumps JOIN steps USING (id)
    WHERE steps.day > known_on AND misfit <= 1.5
        AND NOT EXISTS (FROM steps moved
                        WHERE moved.id = jumps.id AND moved.step <> 1
                            AND moved.day >= jumps.day AND moved.day < steps.day)
    QUALIFY row_number() OVER (PARTITION BY id, jumps.day ORDER BY misfit, steps.day) = 1
),
splits AS (
    SELECT id, day, product(factor) AS split_factor FROM dated GROUP BY id, day
)
SELECT id, day, close_price, split_factor,
       close_price / (SELECT coalesce(product(later.split_factor), 1)
                      FROM splits later
                      WHERE later.id = days.id AND later.day > days.day) AS adjusted_price
FROM days LEFT JOIN splits USING (id, day)
