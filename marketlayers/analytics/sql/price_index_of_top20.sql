WITH days AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS previous_day FROM (SELECT DISTINCT day FROM closes)
),
grown AS (
    SELECT days.day, count(m.id)::INT AS members, count(today.id)::INT AS priced_members,
           coalesce(sum(m.market_cap * coalesce(today.close_price / m.close_price, 1))
                        / sum(m.market_cap), 1) AS growth
    FROM days
    LEFT JOIN ranked_closes m ON m.day = previous_day AND m.cap_rank <= 20 AND m.market_cap > 0
    LEFT JOIN closes today ON today.id = m.id AND today.day = days.day
    GROUP BY days.day
)
SELECT *, 1000 * product(growth) OVER (ORDER BY day) AS index_level FROM grown
