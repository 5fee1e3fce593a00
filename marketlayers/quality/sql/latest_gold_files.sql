SELECT layer AS gold_table, day, count(*) AS files, max(object_key) AS loaded_key,
       first(object_key ORDER BY last_modified DESC, object_key DESC) AS newest_key,
       arg_max(last_modified, object_key) < max(last_modified) AS is_stale,
       day = max(day) OVER (PARTITION BY layer) AS is_current
FROM data_files
WHERE layer IN ('top20', 'market_stats')
GROUP BY layer, day
