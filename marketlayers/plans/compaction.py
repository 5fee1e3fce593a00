"""Compact bronze's many small per-fetch files into a few large files per day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    input_file_name,
    pmod,
    spark_partition_id,
    xxhash64,
)

from marketlayers.functions.checksums import row_hash
from marketlayers.functions.numbers import exact_sum
from marketlayers.functions.times import ingestion_day
from marketlayers.runtime import settings, staged
from marketlayers.schema import SNAPSHOT_COL
from marketlayers.sources.lake import Lake
from marketlayers.sources.table import Table

# About 100 MB of compressed bronze, so that each file maps to one read task.
ROWS_PER_FILE = 2_000_000


class CompactionMismatchError(RuntimeError):
    """Raised when a day's compacted files do not contain the same rows as the source."""


def _compute_daily_checksums(df: DataFrame) -> DataFrame:
    """Return the row count and an order-independent checksum of all values for each day."""
    return (
        df.select(ingestion_day().alias("_day"), row_hash(df.columns).alias("hash"))
        .groupBy("_day")
        .agg(count("*").alias("rows"), exact_sum("hash").alias("checksum"))
    )


def compact(bronze: DataFrame, lake: Lake, rows_per_file: int = ROWS_PER_FILE) -> Table:
    """Copy complete days of bronze into the lake's compacted table and verify the result.

    A day with at most `rows_per_file` rows becomes one file. Larger days are salted across one
    task per output file. The source is not modified.
    """
    table = lake.table("bronze_compacted", bronze.schema)
    source_checksums = staged(_compute_daily_checksums(bronze), "fingerprints")
    expected = set(source_checksums.collect())
    total_files = math.ceil(sum(day.rows for day in expected) / rows_per_file)
    num_tasks = max(total_files, lake.spark.sparkContext.defaultParallelism)

    # One row per day, so this is small enough to broadcast.
    file_counts = source_checksums.select(
        "_day", ceil(col("rows") / rows_per_file).alias("_files")
    )
    # Include the source partition ID in the salt so that duplicate rows are spread out too.
    salt = pmod(xxhash64(row_hash(bronze.columns), spark_partition_id()), col("_files"))
    salted = (
        bronze.withColumn("_day", ingestion_day())
        .join(broadcast(file_counts), "_day")
        .withColumn("_share", salt)
        .repartition(num_tasks, "_day", "_share")
    )
    with settings(
        lake.spark, {"spark.sql.files.maxRecordsPerFile": str(2 * rows_per_file)}
    ):
        table.overwrite_folders(salted, shuffle=False)

    days = source_checksums.select(col("_day").cast("string").alias(SNAPSHOT_COL))
    mismatches = expected - set(
        _compute_daily_checksums(table.read_around(days)).collect()
    )
    if mismatches:
        mismatched_days = ", ".join(sorted(str(day["_day"]) for day in mismatches))
        raise CompactionMismatchError(
            f"{table.path} differs from its source on {mismatched_days}"
        )
    return table


def summarise_compaction(table: Table) -> DataFrame:
    """Return daily row, snapshot, source file and output file counts, and total market cap."""
    partial_totals = (
        table.read()
        .groupBy(SNAPSHOT_COL, "object_id", input_file_name().alias("file"))
        .agg(count("*").alias("rows"), exact_sum("market_cap").alias("market_cap"))
    )
    return partial_totals.groupBy(ingestion_day().alias("day")).agg(
        F.sum("rows").alias("row_count"),
        count_distinct(SNAPSHOT_COL).alias("snapshots"),
        count_distinct("object_id").alias("source_files"),
        F.sum("market_cap").alias("market_cap_sum"),
        count_distinct("file").alias("files_written"),
    )
