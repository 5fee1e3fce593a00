WITH tiers AS (
    SELECT id, date_trunc('week', day)::DATE AS week,
           CASE WHEN market_cap >= 1000000000 THEN 'large'
                WHEN market_cap >= 10000000 THEN 'mid' ELSE 'small' END AS tier
    FROM closes
    QUALIFY day = max(day) OVER (PARTITION BY id, week)
)
SELECT coalesce(this.week, before.week + 7) AS week_start,
       coalesce(before.tier, 'absent') AS from_tier, coalesce(this.tier, 'absent') AS to_tier,
       count(*) AS coins
FROM tiers this FULL JOIN tiers before ON before.id = this.id AND before.week + 7 = this.week
WHERE week_start > (SELECT min(week) FROM tiers) AND week_start <= (SELECT max(week) FROM tiers)
GROUP BY ALL
