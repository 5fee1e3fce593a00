WITH active AS (
    SELECT *, min(week) OVER (PARTITION BY id) AS cohort_week
    FROM (SELECT DISTINCT id, date_trunc('week', day)::DATE AS week FROM usable)
),
grid AS (
    SELECT cohort_week, count(DISTINCT id) AS cohort_coins,
           unnest(range(((SELECT max(week) FROM active) - cohort_week) // 7 + 1))::INT AS weeks_since
    FROM active
    GROUP BY cohort_week
)
SELECT grid.cohort_week, weeks_since, cohort_coins, count(id) AS active_coins,
       count(id) / cohort_coins AS active_share
FROM grid
LEFT JOIN active ON active.cohort_week = grid.cohort_week
                AND active.week = grid.cohort_week + 7 * weeks_since
GROUP BY grid.cohort_week, weeks_since, cohort_coins
