"""Merge late-arriving and revised quotes into the silver and gold tables.

Bronze is never modified. Deliveries go to a separate log, and the latest revision of a quote is
always resolved from that log. An older delivery therefore cannot overwrite a newer one, including
a delete, and the result does not depend on delivery order, batching or duplicates.

A delivery is logged before any other write and marked as restated once it is applied to gold.
Until then its snapshot counts as pending, which lets `catch_up` resume an interrupted merge.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from marketlayers.functions.times import TimestampLike
from marketlayers.operators.bronze import (
    conform_to_schema,
    filter_fetched_since,
    get_snapshot_keys,
    with_snapshot_key,
)
from marketlayers.operators.gold import build_gold, market_stats
from marketlayers.operators.keys import semi_join, anti_join
from marketlayers.operators.revisions import (
    QUOTE_KEY,
    apply_revisions,
    get_latest_revisions,
)
from marketlayers.operators.silver import build_silver, passes_cleaning
from marketlayers.runtime import staged
from marketlayers.schema import (
    DELIVERY_SCHEMA,
    SNAPSHOT_COL,
    SNAPSHOT_KEY,
    SUMMARY_SCHEMA,
    require_columns,
)
from marketlayers.sources.lake import Lake


def _drop_null_ids(deliveries: DataFrame) -> DataFrame:
    return conform_to_schema(deliveries, DELIVERY_SCHEMA).filter(col("id").isNotNull())


def _log_deliveries(deliveries: DataFrame, lake: Lake) -> DataFrame:
    """Append new deliveries to the log and return the distinct quote keys in `deliveries`."""
    require_columns(
        deliveries, ["delivery_id", "delivered_at", *QUOTE_KEY], "merging deliveries"
    )
    valid_deliveries = _drop_null_ids(deliveries)
    lake.deliveries.insert_new(valid_deliveries.distinct(), ["delivery_id"])
    return valid_deliveries.select(*QUOTE_KEY).distinct()


def read_stored_revisions(keys: DataFrame, lake: Lake) -> DataFrame:
    """Return the latest logged delivery per quote matching `keys`, with its full snapshot key."""
    revisions = get_latest_revisions(semi_join(lake.deliveries.read_around(keys), keys))
    return revisions.join(
        get_snapshot_keys(lake.bronze.read_around(keys)), SNAPSHOT_COL, "left"
    )


def apply_stored_revisions(
    bronze: DataFrame, lake: Lake, snapshots: DataFrame | None = None
) -> DataFrame:
    """Apply logged revisions to complete bronze snapshots, so a rerun does not undo a merge.

    If given, `snapshots` selects the revisions and may include snapshots missing from `bronze`.
    """
    keyed_bronze = with_snapshot_key(bronze)
    if not lake.deliveries.exists():
        return keyed_bronze
    timestamps = (
        (bronze if snapshots is None else snapshots).select(SNAPSHOT_COL).distinct()
    )
    return apply_revisions(keyed_bronze, read_stored_revisions(timestamps, lake))


def get_revised_history(bronze: DataFrame, lake: Lake, since: date | None) -> DataFrame:
    """Return the revised history from `since` (all if None), including delivery-only snapshots."""
    return apply_stored_revisions(
        filter_fetched_since(bronze, since), lake, lake.deliveries.read_since(since)
    )


def merge_into_silver(
    deliveries: DataFrame, lake: Lake, processed_at: TimestampLike = None
) -> None:
    """Upsert quotes into silver, deleting those whose latest revision fails cleaning."""
    revisions = staged(
        read_stored_revisions(_log_deliveries(deliveries, lake), lake), "revisions"
    )
    upserts = build_silver(revisions, processed_at).withColumn(
        "is_withdrawn", lit(False)
    )
    tombstones = revisions.filter(~passes_cleaning(revisions)).select(
        *SNAPSHOT_KEY,
        "id",
        "delivery_id",
        "delivered_at",
        lit(True).alias("is_withdrawn"),
    )
    changes = upserts.unionByName(tombstones, allowMissingColumns=True)
    lake.silver.revisions.insert_new(changes, ["delivery_id"])


def find_pending_deliveries(lake: Lake) -> DataFrame | None:
    """Return logged deliveries that may not have been applied to gold, or None if there are none.

    Only logged deliveries are marked as restated, so equal row counts mean nothing is pending.
    This avoids the join in the common case.
    """
    logged = lake.deliveries.read()
    restated = lake.restated.read()
    if not lake.deliveries.exists() or logged.count() == restated.count():
        return None
    return anti_join(logged, restated)


def restate_gold(deliveries: DataFrame, bronze: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the snapshots affected by `deliveries` in both gold tables.

    Returns their stored statistics alongside the coin count and market cap from unrevised bronze.
    """
    affected_timestamps = (
        _log_deliveries(deliveries, lake).select(SNAPSHOT_COL).distinct()
    )
    revisions = staged(read_stored_revisions(affected_timestamps, lake), "revisions")
    snapshots = get_snapshot_keys(revisions)

    def build_gold_input(df: DataFrame) -> DataFrame:
        return build_silver(df).select(*SNAPSHOT_KEY, "id", *SUMMARY_SCHEMA.names)

    # Stage the affected rows so bronze is read once for both gold tables and the previous totals.
    original = staged(
        build_gold_input(semi_join(with_snapshot_key(bronze), snapshots)), "touched"
    )
    unchanged = anti_join(original, revisions.select(*QUOTE_KEY))
    revised = unchanged.unionByName(build_gold_input(revisions))
    lake.write_gold(
        build_gold(revised, by=SNAPSHOT_KEY, snapshots=snapshots), snapshots
    )
    lake.restated.insert_new(_drop_null_ids(deliveries).distinct(), ["delivery_id"])

    previous_stats = market_stats(original, SNAPSHOT_KEY, snapshots).select(
        struct(*SNAPSHOT_KEY).alias("key"),
        col("total_coins").alias("previous_total_coins"),
        col("total_market_cap").alias("previous_total_market_cap"),
    )
    restated_stats = lake.market_stats.read_around(snapshots).withColumn(
        "key", struct(*SNAPSHOT_KEY)
    )
    return restated_stats.join(previous_stats, "key").drop("key")
