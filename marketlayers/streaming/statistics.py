"""Gold market statistics, updated incrementally as each snapshot's files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from marketlayers.functions.numbers import exact_sum
from marketlayers.operators.bronze import with_snapshot_key
from marketlayers.operators.silver import nullify_dropped_rows
from marketlayers.schema import CHANGE_24H, MARKET_STATS_SCHEMA, SNAPSHOT_KEY
from marketlayers.sources.lake import Lake
from marketlayers.sources.table import Table
from marketlayers.streaming.runner import start_stream_writer


def live_market_stats_table(lake: Lake) -> Table:
    """Return the live statistics table, separate from the one that marks snapshots complete."""
    return lake.table("gold/live/market_stats", MARKET_STATS_SCHEMA)


def _compute_partial_stats(batch: DataFrame, batch_id: int) -> DataFrame:
    """Compute mergeable partial aggregates for each snapshot in the batch."""
    return batch.groupBy(*SNAPSHOT_KEY).agg(
        lit(batch_id).cast("long").alias("batch_id"),
        count("id").alias("coins"),
        exact_sum("market_cap").alias("market_cap"),
        F.sum(CHANGE_24H).alias("change_sum"),
        count(CHANGE_24H).alias("changes"),
        F.max("current_price").alias("highest_price"),
        F.min("current_price").alias("lowest_price"),
    )


def _merge_partial_stats(partial_stats: DataFrame) -> DataFrame:
    return partial_stats.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("coins").alias("total_coins"),
        F.sum("market_cap").try_cast("long").alias("total_market_cap"),
        try_divide(F.sum("change_sum"), F.sum("changes")).alias("avg_24h_change"),
        F.max("highest_price").alias("highest_price"),
        F.min("lowest_price").alias("lowest_price"),
    )


def _store(batch: DataFrame, batch_id: int, lake: Lake) -> None:
    partial_stats = _compute_partial_stats(batch, batch_id)
    partials_table = lake.table("gold/live/market_stats_parts", partial_stats.schema)
    partitions = partials_table.insert_new(partial_stats, [*SNAPSHOT_KEY, "batch_id"])
    live_market_stats_table(lake).overwrite_folders(
        _merge_partial_stats(partials_table.read(partitions))
    )


def start_market_stats(
    bronze: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Update each snapshot's statistics with incoming rows, no matter how late they arrive.

    Each batch stores its partial aggregates, and the affected daily partitions are rebuilt from
    all of their partials. No state is held in memory for other snapshots.
    """
    quotes = nullify_dropped_rows(with_snapshot_key(bronze), SNAPSHOT_KEY)
    return start_stream_writer(quotes, _store, lake, "market_stats", interval)
