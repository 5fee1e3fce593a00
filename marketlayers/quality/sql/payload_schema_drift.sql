WITH objects AS MATERIALIZED (
    SELECT *, fetched_at::DATE AS day, row_number() OVER () AS object FROM response_objects
),
known AS (
    SELECT unnest(['id', 'symbol', 'name', 'current_price', 'market_cap', 'total_volume',
                   'price_change_percentage_24h', 'price_change_percentage_7d_in_currency',
                   'circulating_supply', 'last_updated', 'image']) AS field
),
sent AS (
    SELECT day, response_id, object, unnest(json_keys(coin)) AS field,
           unnest(coin -> '$.*') AS value, generate_subscripts(json_keys(coin), 1) AS place
    FROM objects
),
typed AS (
    SELECT day, response_id, field,
           CASE coalesce(json_type(value), 'NULL')
                WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
                ELSE CASE WHEN value::DOUBLE = trunc(value::DOUBLE) THEN 'integer' ELSE 'fraction' END
           END AS json_type
    FROM sent
    QUALIFY place = max(place) OVER (PARTITION BY object, field)
    UNION ALL
    SELECT day, response_id, field, 'absent'
    FROM objects JOIN known ON NOT list_contains(json_keys(coin), field)
)
SELECT day, field, json_type, field IN (FROM known) AS is_known,
       count(*) AS objects, count(DISTINCT response_id) AS responses
FROM typed
GROUP BY day, field, json_type
