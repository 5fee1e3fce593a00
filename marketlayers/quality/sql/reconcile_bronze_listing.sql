SELECT object_id,
       CASE WHEN object_key IS NULL THEN 'unlisted'
            WHEN count(observed_at) = 0 THEN 'no_rows'
            WHEN bool_or(NOT starts_with(object_key, strftime(day, 'bronze/year=%Y/month=%m/day=%d/')))
            THEN 'misfiled' END AS problem,
       object_key, count(observed_at) AS row_count, min(observed_at) AS first_ingested_at
FROM quotes
FULL JOIN (FROM lake_objects WHERE object_key LIKE 'bronze/%.parquet') USING (object_id)
GROUP BY object_id, object_key
HAVING problem IS NOT NULL
