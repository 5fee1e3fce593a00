SELECT c.day, c.id, c.market_cap, c.cap_rank, before.cap_rank AS previous_rank,
       before.cap_rank - c.cap_rank AS places_gained
FROM ranked_closes c LEFT JOIN ranked_closes before ON before.id = c.id AND before.day = c.day - 1
