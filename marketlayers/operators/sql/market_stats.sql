FROM snapshot_stats
