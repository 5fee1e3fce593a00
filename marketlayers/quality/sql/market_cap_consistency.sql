SELECT id, count(*) AS checked, count(*) FILTER (mismatch) AS mismatches,
       min(ratio) AS lowest_ratio, max(ratio) AS highest_ratio,
       max(observed_at) FILTER (mismatch) AS last_mismatch_at
FROM (
    SELECT *, market_cap / (current_price * circulating_supply) AS ratio,
           ratio < 0.95 OR ratio > 1.05 AS mismatch
    FROM usable
    WHERE circulating_supply > 0
)
GROUP BY id
