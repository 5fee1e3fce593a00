WITH RECURSIVE marks AS MATERIALIZED (
    SELECT id, [image] AS mark FROM bronze_quotes WHERE starts_with(image, 'https://')
    UNION
    SELECT id, [upper(symbol), upper(name)] FROM bronze_quotes WHERE symbol <> '' AND name <> ''
),
reached AS (
    SELECT id, id AS other FROM bronze_quotes WHERE id IS NOT NULL
    UNION
    SELECT reached.id, b.id
    FROM reached JOIN marks a ON a.id = reached.other JOIN marks b ON b.mark = a.mark
    WHERE b.id IS NOT NULL
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
