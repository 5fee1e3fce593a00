"""Streaming jobs that update tables as responses, bronze files and storage notifications arrive.

Files can arrive days late, so no job drops late data. The state needed for this is passed between
micro-batches if it has one row per coin. State with one row per file, snapshot or quote is
appended to a date-partitioned table, and each batch reads only the affected partitions.

A batch overwrites its own input only in durable tables, so it can be retried after a failure at
any point, even in the middle of a partition overwrite.

Every `start_*` function returns the running query. Without `interval`, the query processes all
available data and stops. When restarted on the same lake, it resumes from its checkpoint.
"""
