"""Reconcile the contents of stored silver and gold against bronze and the late quotes.

`catch_up` compares row counts, which is cheap but misses values that changed without a logged
delivery, such as in layers built under older cleaning rules. The audit recomputes the layers
without writing them and compares daily checksums, which avoids a row-level join.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from marketlayers.functions.checksums import row_hash
from marketlayers.functions.numbers import exact_sum
from marketlayers.functions.times import TimestampLike, ingestion_day
from marketlayers.operators.bronze import conform_to_schema
from marketlayers.operators.gold import GoldTables, build_top, compute_snapshot_stats
from marketlayers.operators.silver import build_silver
from marketlayers.plans.inventory import union_layers
from marketlayers.plans.late_quotes import get_revised_history
from marketlayers.plans.transform import REQUIRED_BRONZE_COLUMNS
from marketlayers.schema import SNAPSHOT_KEY, require_columns
from marketlayers.sources.lake import Lake
from marketlayers.sources.table import Table

log = logging.getLogger(__name__)

# A floating-point mean depends on summation order, so it is compared within a tolerance.
_MEAN, _TOLERANCE = "avg_24h_change", 1e-9
_CHECKSUM_EXCLUDED_COLUMNS = (_MEAN, "silver_processed_at")


class AuditFailedError(RuntimeError):
    """Raised when stored silver or gold is inconsistent with bronze and the late quotes."""


def _build_expected_gold(revised: DataFrame) -> GoldTables:
    top_df = build_top(build_silver(revised), by=SNAPSHOT_KEY)
    return GoldTables(top_df, compute_snapshot_stats(revised, SNAPSHOT_KEY))


def _compute_checksums(df: DataFrame, table: Table, sign: int) -> DataFrame:
    columns = table.schema.names
    hash_expr = row_hash(
        [name for name in columns if name not in _CHECKSUM_EXCLUDED_COLUMNS]
    )
    mean = zeroifnull(_MEAN) if _MEAN in columns else lit(0.0)
    return (
        conform_to_schema(df, table.schema)
        .select(
            ingestion_day().alias("day"), hash_expr.alias("hash"), mean.alias("mean")
        )
        .groupBy("day")
        .agg(
            lit(sign).alias("sign"),
            count("*").alias("rows"),
            exact_sum("hash").alias("checksum"),
            F.sum("mean").alias("means"),
            F.sum(F.abs("mean")).alias("magnitude"),
        )
    )


def audit_layers(bronze: DataFrame, lake: Lake, since: date | None = None) -> DataFrame:
    """Return expected and stored row counts per day and layer, and whether the contents match.

    `bronze` must contain every snapshot in the lake from `since` onwards, or all if it is None.
    """
    require_columns(bronze, REQUIRED_BRONZE_COLUMNS, "the audit")
    revised = get_revised_history(bronze, lake, since)
    gold = _build_expected_gold(revised)

    def union_checksums(expected: DataFrame, table: Table) -> DataFrame:
        stored = table.read_since(since)
        return _compute_checksums(expected, table, 1).unionByName(
            _compute_checksums(stored, table, -1)
        )

    layers = {
        "silver": union_checksums(build_silver(revised), lake.silver),
        "top20": union_checksums(gold.top, lake.top20),
        "market_stats": union_checksums(gold.stats, lake.market_stats),
    }
    sign = col("sign")
    checksums_match = (count("*") == 2) & (F.min("checksum") == F.max("checksum"))
    means_match = F.abs(F.sum(sign * col("means"))) <= _TOLERANCE * (
        1 + F.max("magnitude")
    )
    return (
        union_layers(layers)
        .groupBy("day", "layer")
        .agg(
            F.sum(when(sign > 0, col("rows")).otherwise(0)).alias("due_rows"),
            F.sum(when(sign < 0, col("rows")).otherwise(0)).alias("stored_rows"),
            (checksums_match & means_match).alias("is_intact"),
        )
    )


def find_inconsistent_days(
    bronze: DataFrame, lake: Lake, since: date | None = None
) -> list[date]:
    """Return the sorted days on which any layer fails the audit, and log each mismatch."""
    mismatches = sorted(
        audit_layers(bronze, lake, since).filter(~col("is_intact")).collect()
    )
    for day, layer, expected_rows, stored_rows, _ in mismatches:
        log.warning(
            "%s differs on %s: %d rows due, %d stored",
            layer,
            day,
            expected_rows,
            stored_rows,
        )
    return sorted({mismatch.day for mismatch in mismatches})


def rebuild_days(
    bronze: DataFrame,
    lake: Lake,
    days: Collection[date],
    processed_at: TimestampLike = None,
) -> None:
    """Rebuild silver and gold for `days`.

    Stored snapshots with no source rows in `bronze` or the late quotes are left unchanged, because
    they could not be recovered.
    """
    if not days:
        return
    require_columns(bronze, REQUIRED_BRONZE_COLUMNS, "the transform")
    revised = get_revised_history(bronze, lake, min(days)).filter(
        ingestion_day().isin(list(days))
    )
    lake.write_silver(build_silver(revised, processed_at), revised)
    lake.write_gold(_build_expected_gold(revised), revised)
    log.info("rebuilt silver and gold of %d days", len(days))
