"""Gold layer: the top coins by market cap and market-wide statistics.

Without `by`, the input is treated as one snapshot. Pass `by` to process many snapshots in one job.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from marketlayers.functions.numbers import exact_sum
from marketlayers.operators.ranking import market_cap_order, top_n
from marketlayers.operators.silver import nullify_dropped_rows
from marketlayers.schema import CHANGE_24H, SUMMARY_SCHEMA, require_columns

TOP_SIZE = 20

# Every published column is part of the sort key, so rows that still tie are interchangeable.
TIE_BREAKERS = ("symbol", "name", "current_price", CHANGE_24H, "total_volume")


class GoldTables(NamedTuple):
    top: DataFrame
    stats: DataFrame


def select_summary_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select `by` and the columns published in the top coins table."""
    return df.select(*by, *SUMMARY_SCHEMA.names)


def top_by_market_cap(
    silver_df: DataFrame, n: int = TOP_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return up to `n` rows with the largest market cap, with a 1-based `position`."""
    return top_n(silver_df, n, market_cap_order(*TIE_BREAKERS), by)


def round_measures(df: DataFrame, scale: int = 2) -> DataFrame:
    """Round the price and 24-hour change to `scale` decimals, with ties away from zero."""
    return df.withColumns(
        {name: F.round(name, scale) for name in ("current_price", CHANGE_24H)}
    )


def build_top(
    silver_df: DataFrame, n: int = TOP_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Build the published top coins table. Measures are rounded after ranking."""
    top_df = top_by_market_cap(select_summary_columns(silver_df, by), n, by)
    return select_summary_columns(round_measures(top_df), [*by, "position"])


def market_stats(
    silver_df: DataFrame, by: Sequence[str] = (), snapshots: DataFrame | None = None
) -> DataFrame:
    """Compute unrounded market statistics from silver. A total that overflows 64 bits is null.

    Every `by` key in `snapshots` also gets a row, even if cleaning dropped all of its rows.
    """
    df = silver_df.select(*by, "id", "market_cap", "current_price", CHANGE_24H)
    if snapshots is not None:
        df = df.unionByName(snapshots.select(*by), allowMissingColumns=True)
    aggregations = {
        "total_coins": count("id"),
        "total_market_cap": exact_sum("market_cap").try_cast("long"),
        "avg_24h_change": avg(CHANGE_24H),
        "highest_price": F.max("current_price"),
        "lowest_price": F.min("current_price"),
    }
    return df.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )


def compute_snapshot_stats(bronze_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `market_stats` directly from bronze in one scan, with a row for every `by` key."""
    return market_stats(nullify_dropped_rows(bronze_df, by), by)


def build_gold(
    silver_df: DataFrame,
    n: int = TOP_SIZE,
    by: Sequence[str] = (),
    snapshots: DataFrame | None = None,
) -> GoldTables:
    """Build the top coins and market statistics tables from the same silver rows."""
    require_columns(silver_df, ["id", *SUMMARY_SCHEMA.names], "gold")
    return GoldTables(
        build_top(silver_df, n, by), market_stats(silver_df, by, snapshots)
    )
