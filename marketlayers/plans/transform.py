"""Transform selected bronze snapshots and write them to silver and gold."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc,
    col,
    count,
    desc,
    spark_partition_id,
    zeroifnull,
)

from marketlayers.functions.times import TimestampLike, ingestion_day
from marketlayers.operators.gold import GoldTables, build_top, compute_snapshot_stats
from marketlayers.operators.silver import MEASURES, build_silver, layer_row_counts
from marketlayers.operators.views import preview
from marketlayers.plans.late_quotes import apply_stored_revisions
from marketlayers.runtime import cached
from marketlayers.schema import SNAPSHOT_COL, SNAPSHOT_KEY, require_columns
from marketlayers.sources.lake import Lake, NoBronzeError

log = logging.getLogger(__name__)

REQUIRED_BRONZE_COLUMNS = (
    SNAPSHOT_COL,
    "id",
    "symbol",
    "name",
    *MEASURES,
    "last_updated",
)

# Number of recent uploads to look up by id before falling back to a join with the full listing.
RECENT_UPLOADS = 100

# Small-file threshold (about 25 MB). Avoiding files with fewer rows is worth a shuffle.
_SMALL_FILE_ROWS = 500_000


@dataclass(frozen=True)
class RowCounts:
    bronze_rows: int
    silver_rows: int


@dataclass(frozen=True)
class SnapshotReport:
    snapshot: str
    counts: RowCounts
    bronze_preview: list[Row]
    top_preview: list[Row]


def find_last_uploaded_snapshot(
    bronze: DataFrame, objects: DataFrame, recent_limit: int = RECENT_UPLOADS
) -> str:
    """Return the latest snapshot timestamp in the most recently uploaded bronze file.

    Old files can be re-uploaded, so this may not be the latest snapshot overall. Empty files are
    skipped. The ids of the last `recent_limit` uploads are pushed down to the scan as a filter;
    bronze is joined with the full listing only if all of those files are empty.
    """
    require_columns(bronze, ["object_id", SNAPSHOT_COL], "finding the last upload")
    files = objects.filter(col("object_key").startswith("bronze/"))
    sort_order = [desc("last_modified"), asc("object_key")]
    latest_per_file = bronze.groupBy("object_id").agg(
        F.max(SNAPSHOT_COL).alias(SNAPSHOT_COL)
    )

    recent_ids = [
        file.object_id for file in files.orderBy(*sort_order).take(recent_limit)
    ]
    candidates = latest_per_file.filter(col("object_id").isin(recent_ids)).collect()
    latest = min(
        candidates, key=lambda file: recent_ids.index(file.object_id), default=None
    )
    latest = (
        latest or files.join(latest_per_file, "object_id").orderBy(*sort_order).first()
    )
    if latest is None:
        raise NoBronzeError(
            "no listed bronze file holds any rows; ingest responses first"
        )
    log.info(
        "the last bronze upload, object %d, holds snapshot %s",
        latest.object_id,
        latest[SNAPSHOT_COL],
    )
    return latest[SNAPSHOT_COL]


def get_latest_snapshot(bronze: DataFrame) -> DataFrame:
    """Return the latest snapshot's rows, collecting its timestamp first for predicate pushdown."""
    latest = bronze.select(SNAPSHOT_COL).orderBy(desc(SNAPSHOT_COL)).first()
    return (
        bronze
        if latest is None
        else bronze.filter(col(SNAPSHOT_COL) == latest[SNAPSHOT_COL])
    )


def build_gold_from_bronze(bronze: DataFrame, lake: Lake) -> GoldTables:
    """Build gold for every snapshot in `bronze` without writing the intermediate silver data."""
    require_columns(bronze, REQUIRED_BRONZE_COLUMNS, "the transform")
    revised = apply_stored_revisions(bronze, lake)
    top = build_top(build_silver(revised), by=SNAPSHOT_KEY)
    return GoldTables(top, compute_snapshot_stats(revised, SNAPSHOT_KEY))


def store_silver(
    bronze: DataFrame, lake: Lake, processed_at: TimestampLike = None
) -> RowCounts:
    """Clean complete snapshots and write them to silver, overwriting their existing rows."""
    require_columns(bronze, REQUIRED_BRONZE_COLUMNS, "the transform")
    revised = apply_stored_revisions(bronze, lake)
    counts, can_skip_shuffle = profile_bronze(revised)
    location = lake.write_silver(
        build_silver(revised, processed_at), bronze, shuffle=not can_skip_shuffle
    )
    log.info(
        "%d of %d bronze rows are in %s",
        counts.silver_rows,
        counts.bronze_rows,
        location,
    )
    return counts


def profile_bronze(bronze: DataFrame) -> tuple[RowCounts, bool]:
    """Return row counts and whether bronze is clustered by day well enough to skip the shuffle.

    Without a shuffle, each task writes one file per day it reads. This is worthwhile if there is
    enough parallelism for the cluster and the files are either large or limited to a few per day.
    """
    tagged = bronze.withColumns(
        {"_task": spark_partition_id(), "_day": ingestion_day()}
    )
    stats = (
        layer_row_counts(tagged, ["_task", "_day"])
        .agg(
            zeroifnull(F.sum("bronze_rows")).alias("bronze_rows"),
            zeroifnull(F.sum("silver_rows")).alias("silver_rows"),
            count("*").alias("files"),
            approx_count_distinct("_task", rsd=0.15).alias("tasks"),
            approx_count_distinct("_day", rsd=0.15).alias("days"),
        )
        .first()
    )
    has_enough_tasks = (
        2 * stats.tasks >= bronze.sparkSession.sparkContext.defaultParallelism
    )
    has_few_files = stats.files <= 2 * stats.days + stats.silver_rows / _SMALL_FILE_ROWS
    return (
        RowCounts(stats.bronze_rows, stats.silver_rows),
        has_enough_tasks and has_few_files,
    )


def transform(
    bronze: DataFrame, lake: Lake, processed_at: TimestampLike = None
) -> RowCounts:
    """Overwrite silver and gold for the snapshots in `bronze`, leaving the others unchanged."""
    counts = store_silver(bronze, lake, processed_at)
    log.info("gold is in %s", lake.write_gold(build_gold_from_bronze(bronze, lake)))
    return counts


def transform_snapshot(
    bronze: DataFrame, snapshot: str, lake: Lake, processed_at: TimestampLike = None
) -> SnapshotReport:
    """Transform the rows with timestamp `snapshot` and preview the input and output."""
    require_columns(bronze, REQUIRED_BRONZE_COLUMNS, "the transform")
    with cached(bronze.filter(col(SNAPSHOT_COL) == snapshot)) as snapshot_df:
        bronze_preview = preview(snapshot_df).collect()
        if not bronze_preview:
            raise NoBronzeError(f"bronze holds no snapshot {snapshot}")
        counts = transform(snapshot_df, lake, processed_at)
        top = lake.top20.read_around(snapshot_df).filter(col(SNAPSHOT_COL) == snapshot)
        report = SnapshotReport(
            snapshot, counts, bronze_preview, preview(top).collect()
        )
    for title, preview_rows in (
        ("bronze", report.bronze_preview),
        ("the top 20", report.top_preview),
    ):
        log.info("%s starts with:\n%s", title, "\n".join(map(str, preview_rows)))
    return report
