"""Utilities for partition sizing, hot key detection and skewed joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from marketlayers.runtime import estimate_size_bytes, settings, staged

# Keys with at most this many rows are never split: sorting them in a single task is faster.
HOT_KEY_ROWS_SETTING = "spark.marketlayers.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000

# Target rows per task for steps that buffer their input. Spark sizes tasks by compressed bytes,
# which greatly underestimates the memory footprint of narrow rows.
TASK_ROWS_SETTING = "spark.marketlayers.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Blocks are hash partitioned, so each shuffle partition needs several to balance the load.
_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 50_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_block_count(spark: SparkSession, rows: int = 0) -> int:
    """Return the number of equal-sized blocks needed to spread a table over all shuffle tasks.

    If the row count `rows` is given, blocks are also small enough for several to fit in one task.
    """
    num_tasks = max(get_shuffle_partitions(spark), compute_task_count(spark, rows))
    return min(_BLOCKS_PER_PARTITION * num_tasks, _MAX_BLOCKS)


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def compute_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count needed for `rows` rows, using more cores when worth the overhead."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        rows // max(_get_hot_key_threshold(spark), 1),
    )
    return max(math.ceil(rows / _get_rows_per_task(spark)), parallelism, 1)


def repartition_for_row_count(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition `df` by `keys`, sized for `rows` rows. Spark does not coalesce the partitions."""
    return df.repartition(compute_task_count(df.sparkSession, rows), *keys)


def stage_with_sized_shuffles(df: DataFrame, rows: int, label: str) -> DataFrame:
    """Materialise `df` with `staged`, sizing each of its shuffles for `rows` rows.

    Unlike a repartition, this allows map-side aggregation of hot keys before the shuffle.
    """
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(compute_task_count(df.sparkSession, rows)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(df.sparkSession, shuffle_conf):
        return staged(df, label)


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input files are small enough (100 MB by default) to skip skew handling."""
    return estimate_size_bytes(rows) <= 4_000 * _get_hot_key_threshold(
        rows.sparkSession
    )


def busy_keys(rows: DataFrame, key: Column | str) -> tuple[dict, int]:
    """Return the row count of each hot value of `key`, and the number of remaining rows.

    A key above the hot key threshold is hot if it has at least half the rows of an average shuffle
    partition, or half the target rows per task. Only counts are shuffled, and at most
    `_MAX_BLOCKS` keys are collected regardless of table size.
    """
    spark = rows.sparkSession
    row_count = col("rows")
    counts = rows.groupBy(key).count().toDF("key", "rows")
    pooled_counts = counts.withColumn(
        "key", when(row_count > _get_hot_key_threshold(spark), col("key"))
    )
    # The rollup's largest row is the grand total. A subquery for it would scan cached rows twice.
    rollup_counts = pooled_counts.rollup("key").agg(F.sum(row_count).alias("rows"))
    # The limit cannot drop a hot key: at most `_MAX_BLOCKS` / 2 keys can have a large enough share.
    top_counts = rollup_counts.orderBy(row_count.desc()).limit(_MAX_BLOCKS).collect()
    total = top_counts[0].rows if top_counts else 0
    rows_per_task = _get_rows_per_task(spark)
    num_blocks = compute_block_count(spark)

    def is_hot(count: int) -> bool:
        return (
            count * (_MAX_BLOCKS if 2 * count > rows_per_task else num_blocks)
            >= 2 * total
        )

    hot_counts = {
        value: count
        for value, count in top_counts
        if value is not None and is_hot(count)
    }
    return hot_counts, total - sum(hot_counts.values())


def join_totals(
    rows: DataFrame, totals: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate on the same key, keeping skew join optimisation available.

    Adaptive query execution splits skewed partitions only if both sides come directly from a
    shuffle. The aggregate would reuse its partitioning, so its few rows are rebalanced first.
    """
    return rows.join(totals.hint("rebalance"), list(on), how)
