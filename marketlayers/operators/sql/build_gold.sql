FROM top20 JOIN snapshot_stats USING (ingestion_timestamp)
