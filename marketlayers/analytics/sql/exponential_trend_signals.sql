WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT id, day, close_price, row_number() OVER (PARTITION BY id ORDER BY day) AS step FROM closes
),
steps AS (
    SELECT *, close_price AS ema_12, close_price AS ema_26, 0::DOUBLE AS gain, 0::DOUBLE AS loss
    FROM numbered
    WHERE step = 1
    UNION ALL
    SELECT n.*,
           2 / 13 * n.close_price + (1 - 2 / 13) * ema_12,
           2 / 27 * n.close_price + (1 - 2 / 27) * ema_26,
           (13 * gain + greatest(n.close_price - s.close_price, 0)) / 14,
           (13 * loss + greatest(s.close_price - n.close_price, 0)) / 14
    FROM steps s JOIN numbered n ON n.id = s.id AND n.step = s.step + 1
)
SELECT id, day, close_price, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS strength_14
FROM steps
