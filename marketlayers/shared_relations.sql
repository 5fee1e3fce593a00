-- Relations that the queries' statements share. Times are UTC without a zone.
WITH

-- Bronze with NaN as null.
quotes AS (
    SELECT * REPLACE (
               if(isnan(current_price), NULL, current_price) AS current_price,
               if(isnan(total_volume), NULL, total_volume) AS total_volume,
               if(isnan(price_change_percentage_24h), NULL, price_change_percentage_24h)
                   AS price_change_percentage_24h,
               if(isnan(price_change_percentage_7d_in_currency), NULL,
                  price_change_percentage_7d_in_currency) AS price_change_percentage_7d_in_currency,
               if(isnan(circulating_supply), NULL, circulating_supply) AS circulating_supply),
           ingestion_timestamp::TIMESTAMP AS observed_at,
           left(ingestion_timestamp, 10)::DATE AS day
    FROM bronze_quotes
),

-- Each saved response once, with the reason why it yields no snapshot.
responses AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
           CASE WHEN status_code IS NULL THEN 'no_response'
                WHEN status_code <> 200 THEN 'bad_status'
                WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty_body'
                -- DuckDB's parser lets trailing commas, NaN and Infinity pass.
                WHEN NOT json_valid(body)
                  OR regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                                    ',\s*[\]}]|NaN|Infinity') THEN 'malformed_json'
                WHEN json_type(body) <> 'ARRAY' THEN 'wrong_shape'
                WHEN json_array_length(body) = 0 THEN 'no_coins'
                WHEN list_distinct(json_type(body, '$[*]')) <> ['OBJECT'] THEN 'wrong_shape'
           END AS reason
    FROM (SELECT DISTINCT * FROM market_responses)
),

response_objects AS (
    SELECT response_id, fetched_at,
           unnest(json_extract(CASE WHEN reason IS NULL THEN body END, '$[*]')) AS coin
    FROM responses
),

-- Every numeric text of the inputs with its value as a double and as a truncated long.
numbers AS (
    SELECT text,
           CASE WHEN isfinite(number) THEN number END AS as_double,
           CASE WHEN abs(number) < 0.5 THEN 0
                WHEN NOT regexp_matches(bare, '[eE]')
                THEN try_cast(regexp_replace(bare, '^([+-]?)(\d*).*', '\10\2') AS BIGINT)
                ELSE try_cast(trunc(try_cast(bare AS DECIMAL(38, 18))) AS BIGINT)
           END AS as_long
    FROM (
        SELECT text, regexp_replace(text, '\s', '', 'g') AS bare, try_cast(bare AS DOUBLE) AS number
        FROM (
            SELECT unnest([current_price, market_cap, total_volume, price_change_percentage_24h,
                           price_change_percentage_7d_in_currency, circulating_supply]) AS text
            FROM text_quotes
            UNION
            SELECT unnest(coin ->> '$.*') FROM response_objects
        )
        WHERE regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
    )
),

response_quotes AS (
    SELECT response_id, fetched_at,
           coin ->> 'id' AS id, coin ->> 'symbol' AS symbol, coin ->> 'name' AS name,
           price.as_double AS current_price, cap.as_long AS market_cap,
           volume.as_double AS total_volume, daily.as_double AS price_change_percentage_24h,
           weekly.as_double AS price_change_percentage_7d_in_currency,
           supply.as_double AS circulating_supply,
           coin ->> 'last_updated' AS last_updated, coin ->> 'image' AS image,
           replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
               AS ingestion_timestamp
    FROM response_objects
    LEFT JOIN numbers price ON price.text = (coin ->> 'current_price')
    LEFT JOIN numbers cap ON cap.text = (coin ->> 'market_cap')
    LEFT JOIN numbers volume ON volume.text = (coin ->> 'total_volume')
    LEFT JOIN numbers daily ON daily.text = (coin ->> 'price_change_percentage_24h')
    LEFT JOIN numbers weekly ON weekly.text = (coin ->> 'price_change_percentage_7d_in_currency')
    LEFT JOIN numbers supply ON supply.text = (coin ->> 'circulating_supply')
),

-- Every readable update time of the inputs with its instant.
update_times AS (
    SELECT text,
           try_cast(part.minute || coalesce(nullif(part.seconds, ''), ':00') AS TIMESTAMP)
               - to_minutes((CASE part.sign WHEN '-' THEN -1 ELSE 1 END)
                            * (60 * ('0' || part.hours)::INT + ('0' || part.minutes)::INT))
               AS updated_at
    FROM (
        SELECT text,
               regexp_extract(
                   text,
                   '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?'
                       || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)?$',
                   ['minute', 'seconds', 'sign', 'hours', 'minutes']) AS part
        FROM (
            SELECT last_updated AS text FROM bronze_quotes
            UNION SELECT last_updated FROM text_quotes
            UNION SELECT coin ->> 'last_updated' FROM response_objects
        )
    )
),

silver AS (
    SELECT quotes.* EXCLUDE (object_id) REPLACE (
               upper(symbol) AS symbol,
               try_cast(trunc(total_volume) AS BIGINT) AS total_volume,
               updated_at AS last_updated)
    FROM quotes LEFT JOIN update_times ON text = quotes.last_updated
    WHERE current_price > 0 AND market_cap IS NOT NULL
),

text_silver AS (
    SELECT q.* REPLACE (
               upper(symbol) AS symbol, price.as_double AS current_price, cap.as_long AS market_cap,
               volume.as_long AS total_volume, daily.as_double AS price_change_percentage_24h,
               updated_at AS last_updated)
    FROM text_quotes q
    JOIN numbers price ON price.text = q.current_price
    LEFT JOIN numbers cap ON cap.text = q.market_cap
    LEFT JOIN numbers volume ON volume.text = q.total_volume
    LEFT JOIN numbers daily ON daily.text = q.price_change_percentage_24h
    LEFT JOIN update_times ON update_times.text = q.last_updated
    WHERE price.as_double > 0 AND q.market_cap IS NOT NULL
),

unrounded_top20 AS (
    SELECT ingestion_timestamp,
           (row_number() OVER (
               PARTITION BY ingestion_timestamp
               ORDER BY market_cap DESC, symbol, name, current_price, price_change_percentage_24h,
                        total_volume))::INT AS position,
           name, symbol, current_price, market_cap, total_volume, price_change_percentage_24h
    FROM silver
    QUALIFY position <= 20
),

-- Rounding goes through the shortest decimal text, so that 1.005 is a half.
top20 AS (
    SELECT * REPLACE (
        round(current_price::VARCHAR::DECIMAL(38, 19), 2)::DOUBLE AS current_price,
        round(price_change_percentage_24h::VARCHAR::DECIMAL(38, 19), 2)::DOUBLE
            AS price_change_percentage_24h)
    FROM unrounded_top20
),

latest_top20 AS (
    FROM top20 WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM bronze_quotes)
),

table_cells AS (
    SELECT ingestion_timestamp, position, name, symbol,
           format('${:,.2f}', current_price) AS headline_price,
           format('${:,.4f}', current_price) AS price_usd,
           format('${:,}', market_cap) AS market_cap_usd,
           format('{:.2f}%', price_change_percentage_24h) AS change_24h
    FROM top20
),

headline_numbers AS (
    SELECT ingestion_timestamp,
           arg_min(current_price, position) FILTER (symbol = 'BTC') AS btc_price,
           arg_min(current_price, position) FILTER (symbol = 'ETH') AS eth_price,
           count(*) FILTER (price_change_percentage_24h > 0) AS gainers,
           count(*) AS top_rows,
           sum((price_change_percentage_24h::DECIMAL(30, 2) * 100)::HUGEINT)
               / count(price_change_percentage_24h) AS hundredths
    FROM top20
    GROUP BY ALL
),

headline_texts AS (
    SELECT ingestion_timestamp,
           format('${:,.2f}', btc_price) AS btc_price,
           format('${:,.2f}', eth_price) AS eth_price,
           gainers || ' / ' || top_rows AS gainers,
           CASE WHEN hundredths < 0 THEN '-' ELSE '' END
               || format('{:.2f}%', round_even(abs(hundredths), 0) / 100) AS avg_change
    FROM headline_numbers
),

snapshot_stats AS (
    SELECT ingestion_timestamp,
           count(id) AS total_coins,
           try_cast(sum(market_cap) AS BIGINT) AS total_market_cap,
           avg(price_change_percentage_24h) AS avg_24h_change,
           max(current_price) AS highest_price,
           min(current_price) AS lowest_price
    FROM (SELECT DISTINCT ingestion_timestamp FROM bronze_quotes)
    LEFT JOIN silver USING (ingestion_timestamp)
    GROUP BY ALL
),

winning_deliveries AS (
    FROM late_quotes
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ingestion_timestamp, id ORDER BY delivered_at DESC, delivery_id DESC) = 1
),

revised_silver AS (
    SELECT ingestion_timestamp, id, upper(symbol) AS symbol, name, current_price, market_cap,
           try_cast(trunc(total_volume) AS BIGINT) AS total_volume,
           if(isnan(price_change_percentage_24h), NULL, price_change_percentage_24h)
               AS price_change_percentage_24h,
           delivery_id
    FROM (
        FROM bronze_quotes ANTI JOIN winning_deliveries USING (ingestion_timestamp, id)
        UNION ALL BY NAME
        FROM winning_deliveries
    )
    WHERE current_price > 0 AND NOT isnan(current_price) AND market_cap IS NOT NULL
),

usable AS (
    FROM quotes WHERE current_price > 0 AND market_cap IS NOT NULL AND id IS NOT NULL
),

observations AS (
    SELECT id, observed_at, max(current_price) AS price FROM usable GROUP BY ALL
),

closes AS (
    SELECT id, day, current_price AS close_price, market_cap,
           price_change_percentage_24h AS change_24h
    FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY id, day
        ORDER BY observed_at DESC, current_price DESC, market_cap DESC, change_24h DESC) = 1
),

ranked_closes AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY market_cap DESC, id) AS cap_rank
    FROM closes
),

volumes AS (
    SELECT id, day, total_volume AS volume
    FROM usable
    WHERE total_volume > 0
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY observed_at DESC, volume DESC) = 1
),

daily_returns AS (
    SELECT today.id, today.day, ln(today.close_price / before.close_price) AS log_return,
           before.market_cap AS previous_cap
    FROM closes today JOIN closes before ON before.id = today.id AND before.day = today.day - 1
),

tracked_correlations AS (
    WITH tracked AS (
        FROM daily_returns
        WHERE id IN (
            SELECT id FROM closes GROUP BY id ORDER BY arg_max(market_cap, day) DESC, id LIMIT 100)
    )
    SELECT a.id AS id_a, b.id AS id_b, count(*)::INT AS common_days,
           CASE WHEN count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1
                THEN corr(a.log_return, b.log_return) END AS correlation
    FROM tracked a JOIN tracked b ON a.day = b.day AND a.id < b.id
    GROUP BY ALL
    HAVING count(*) >= 20
),

data_files AS (
    SELECT * EXCLUDE (parts)
    FROM (
        SELECT *, string_split(object_key, '/') AS parts,
               CASE parts[1] WHEN 'gold' THEN parts[5] ELSE parts[1] END AS layer,
               try_cast(parts[2][6:] || '-' || parts[3][7:] || '-' || parts[4][5:] AS DATE) AS day
        FROM lake_objects
        WHERE regexp_full_match(object_key,
                  '(bronze|silver)/year=\d{4}/month=\d\d/day=\d\d/[^/]*\.parquet')
           OR regexp_full_match(object_key,
                  'gold/year=\d{4}/month=\d\d/day=\d\d/(top20|market_stats)/[^/]*\.parquet')
    )
    WHERE day >= DATE '0001-01-01'
)
