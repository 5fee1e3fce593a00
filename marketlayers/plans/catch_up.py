"""Incrementally process pending snapshots, resuming wherever an earlier run stopped.

Each snapshot's row count in every layer is compared with the count expected from bronze. This
detects snapshots that are missing, partially written, or extended by a late-arriving file.
Revised values do not change row counts, so they are detected from the delivery log instead.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count_if, least, lit, struct, when

from marketlayers.functions.times import TimestampLike
from marketlayers.operators.bronze import with_snapshot_key
from marketlayers.operators.gold import TOP_SIZE, build_top, market_stats
from marketlayers.operators.keys import semi_join
from marketlayers.operators.silver import passes_cleaning
from marketlayers.plans.inventory import row_count, union_layers
from marketlayers.plans.late_quotes import (
    merge_into_silver,
    read_stored_revisions,
    find_pending_deliveries,
    apply_stored_revisions,
)
from marketlayers.plans.transform import REQUIRED_BRONZE_COLUMNS, store_silver
from marketlayers.runtime import staged
from marketlayers.schema import SNAPSHOT_COL, SNAPSHOT_KEY, require_columns
from marketlayers.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PendingCounts:
    """The number of pending snapshots that a run found in each layer."""

    silver: int
    top20: int
    market_stats: int


@dataclass(frozen=True)
class _PendingWork:
    """The pending snapshots of one layer, and whether it has stale rows for any of them."""

    snapshots: DataFrame
    count: int
    folders: list[str]
    has_stale_rows: bool
    is_everything: bool

    def part_of(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the pending snapshots. A full backfill needs every row and skips the join."""
        return df if self.is_everything else semi_join(df, self.snapshots)


def _finish_pending_merges(lake: Lake, processed_at: TimestampLike) -> DataFrame | None:
    """Merge deliveries left pending by an interrupted run into silver and return them, if any.

    They can belong to any day, since a snapshot may consist entirely of late quotes.
    """
    deliveries = find_pending_deliveries(lake)
    if deliveries is None:
        return None
    deliveries = staged(deliveries, "unrestated")
    merge_into_silver(deliveries, lake, processed_at)
    return deliveries


def _count_snapshot_rows(
    bronze: DataFrame, lake: Lake, merged_deliveries: DataFrame | None
) -> DataFrame:
    """Count per-layer and expected rows (`due_rows`) for each snapshot on the days in `bronze`."""
    tables = {
        "silver": lake.silver,
        "top20": lake.top20,
        "market_stats": lake.market_stats,
    }
    any_table_exists = any(table.exists() for table in tables.values())
    days = lake.silver.folders_of(bronze) if any_table_exists else []
    revised = apply_stored_revisions(bronze, lake)
    pending_revisions = revised.limit(0)
    if merged_deliveries is not None:
        days += lake.silver.folders_of(merged_deliveries)
        pending_revisions = read_stored_revisions(
            merged_deliveries.select(SNAPSHOT_COL).distinct(), lake
        )
    layers = {
        "unrestated": pending_revisions.select(*SNAPSHOT_KEY),
        "bronze": revised.select(*SNAPSHOT_KEY, passes_cleaning(revised).alias("due")),
        **{
            name: table.read(days).select(*SNAPSHOT_KEY)
            for name, table in tables.items()
        },
    }
    expected_rows = count_if("due").alias("due_rows")
    return (
        union_layers(layers)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*map(row_count, layers), expected_rows)
    )


def _find_pending_work(
    bronze: DataFrame, lake: Lake, merged_deliveries: DataFrame | None
) -> list[_PendingWork]:
    """Return the pending work for silver, the top 20 and the market statistics, in that order."""
    counts = staged(_count_snapshot_rows(bronze, lake, merged_deliveries), "row-counts")
    has_mismatch = {"silver": col("silver_rows") != col("due_rows")}
    has_mismatch["top20"] = has_mismatch["silver"] | (
        col("top20_rows") != least("due_rows", lit(TOP_SIZE))
    )
    has_mismatch["market_stats"] = has_mismatch["top20"] | (
        col("market_stats_rows") != 1
    )
    # Stored snapshots that are not in `bronze` are left unchanged.
    is_pending = {
        layer: (col("bronze_rows") > 0) & condition
        for layer, condition in has_mismatch.items()
    }
    for layer in ("top20", "market_stats"):
        is_pending[layer] |= col("unrestated_rows") > 0
    is_empty = col("due_rows") + col("silver_rows") == 0

    def summarise_pending(layer: str) -> Column:
        return struct(
            count_if(is_pending[layer]),
            collect_set(when(is_pending[layer], col("folder"))),
            count_if(is_pending[layer] & (col(f"{layer}_rows") > 0)) > 0,
            count_if(~is_pending[layer] & ~is_empty) == 0,
        )

    summaries = counts.withColumn("folder", lake.silver.folder_name()).agg(
        *map(summarise_pending, is_pending)
    )
    return [
        _PendingWork(counts.filter(condition).select(*SNAPSHOT_KEY), *summary)
        for condition, summary in zip(is_pending.values(), summaries.first())
    ]


def catch_up(
    bronze: DataFrame,
    lake: Lake,
    processed_at: TimestampLike = None,
    silver_only: bool = False,
) -> PendingCounts:
    """Update silver and gold for the complete snapshots in `bronze`, skipping finished work.

    `silver_only` stops the run before gold; the next run resumes from there.
    """
    require_columns(bronze, REQUIRED_BRONZE_COLUMNS, "the transform")
    merged_deliveries = _finish_pending_merges(lake, processed_at)
    silver_work, top_work, stats_work = _find_pending_work(
        bronze, lake, merged_deliveries
    )
    pending_counts = PendingCounts(silver_work.count, top_work.count, stats_work.count)
    log.info("snapshots to transform: %s", pending_counts)

    def read_silver(work: _PendingWork) -> DataFrame:
        return work.part_of(lake.silver.read(work.folders))

    # Delete stale gold rows first; they would look up to date once silver is repaired.
    for table, work in ((lake.market_stats, stats_work), (lake.top20, top_work)):
        if work.has_stale_rows:
            table.withdraw(work.snapshots)
    if silver_work.count:
        store_silver(silver_work.part_of(with_snapshot_key(bronze)), lake, processed_at)
    if silver_only:
        return pending_counts
    if top_work.count:
        lake.top20.append(build_top(read_silver(top_work), by=SNAPSHOT_KEY))
    if stats_work.count:
        lake.market_stats.append(
            market_stats(read_silver(stats_work), SNAPSHOT_KEY, stats_work.snapshots)
        )
    if merged_deliveries is not None:
        lake.restated.append(merged_deliveries)
    return pending_counts
