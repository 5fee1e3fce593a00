WITH labels AS (
    SELECT id, observed_at, upper(symbol) AS ticker, name
    FROM quotes
    WHERE id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, observed_at ORDER BY ticker, name) = 1
),
stretches AS (
    SELECT id, ticker, name, min(observed_at) AS valid_from, count(*) AS observations
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY observed_at)
                  - row_number() OVER (PARTITION BY id, ticker, name ORDER BY observed_at) AS run
        FROM labels
    )
    GROUP BY id, ticker, name, run
)
SELECT id, (row_number() OVER w)::INT AS version, ticker AS symbol, name, valid_from,
       lead(valid_from) OVER w AS valid_to, observations
FROM stretches
WINDOW w AS (PARTITION BY id ORDER BY valid_from)
