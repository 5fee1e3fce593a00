SELECT * EXCLUDE (object_id) FROM bronze_quotes
