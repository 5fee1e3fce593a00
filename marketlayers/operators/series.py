"""Per-coin time series shared by the analytics.

Each series aggregates bronze, so partial aggregation reduces duplicates and hot keys before the
shuffle. A daily series has at most one row per coin and day, so its per-coin windows are bounded
by the number of days. Observations have no such bound and are processed through a `Timeline`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    lag,
    log,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_date,
    when,
)

from marketlayers.functions.times import ingested_at, ingestion_day
from marketlayers.operators.ranking import max_per_group
from marketlayers.operators.silver import (
    blank_nans,
    drop_incomplete,
    keep_positive_prices,
)
from marketlayers.operators.timeline import Timeline
from marketlayers.schema import CHANGE_24H


def get_valid_quotes(bronze_df: DataFrame) -> DataFrame:
    """Return cleaned quotes that have a coin id, with `observed_at` and `day` from ingestion time.

    NaN becomes null, and the price and 24-hour change are renamed to `price` and `change_24h`.
    """
    return (
        bronze_df.transform(drop_incomplete, ["id", "current_price", "market_cap"])
        .transform(keep_positive_prices)
        .transform(blank_nans)
        .withColumns({"observed_at": ingested_at(), "day": ingestion_day()})
        .withColumnsRenamed({"current_price": "price", CHANGE_24H: "change_24h"})
    )


def get_price_observations(bronze_df: DataFrame) -> DataFrame:
    """Return one `price` per coin and ingestion time, keeping the highest among duplicates."""
    return (
        get_valid_quotes(bronze_df)
        .groupBy("id", "observed_at")
        .agg(F.max("price").alias("price"))
    )


def build_price_timeline(quotes: DataFrame) -> Timeline:
    """Build a `Timeline` of each coin's price observations from valid quotes."""
    return Timeline.of(quotes, "id", "observed_at", price=F.max("price"))


def get_daily_closes(bronze_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `close_price` and `extra_columns` from each coin's last quote of each day.

    Ties are broken by the highest price, then by the highest value of each extra column in order.
    """
    closes = max_per_group(
        get_valid_quotes(bronze_df),
        ["id", "day"],
        ["observed_at", "price", *extra_columns],
    )
    return closes.select("id", "day", col("price").alias("close_price"), *extra_columns)


def get_daily_volumes(bronze_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each coin's last positive `volume` of each day.

    Volumes are already 24-hour totals, so they are never summed.
    """
    traded_df = get_valid_quotes(bronze_df).filter(col("total_volume") > 0)
    latest_df = max_per_group(
        traded_df, ["id", "day"], ["observed_at", "total_volume", *extra_columns]
    )
    return latest_df.select(
        "id", "day", col("total_volume").alias("volume"), *extra_columns
    )


def coin_day_window() -> WindowSpec:
    """Return a per-coin window ordered by day. Range frames are measured in calendar days."""
    return Window.partitionBy("id").orderBy(unix_date("day"))


def global_period_window(period: Column | str = "day") -> WindowSpec:
    """Return an unpartitioned window ordered by `period`.

    Use only on tables already aggregated to a fixed number of rows per period.
    """
    return Window.orderBy(period)


def previous_day_value(value: Column | str) -> Column:
    """Return a coin's `value` on the previous calendar day, or null if that day has no row."""
    is_consecutive_day = datediff("day", lag("day").over(coin_day_window())) == 1
    return when(is_consecutive_day, lag(value).over(coin_day_window()))


def log_return() -> Column:
    """Return the natural log of the ratio of the close to the previous calendar day's close."""
    return log(col("close_price") / previous_day_value("close_price"))


def compute_daily_returns(closes: DataFrame) -> DataFrame:
    """Add `log_return` to the daily closes and drop rows where it is null."""
    return closes.withColumn("log_return", log_return()).filter(
        col("log_return").isNotNull()
    )


def build_return_vectors(bronze_df: DataFrame, min_returns: int) -> DataFrame:
    """Build an L2-normalised sparse vector of returns per coin, with epoch days as `positions`.

    Coins with fewer than `min_returns` returns, or only zero returns, are excluded.
    """
    returns = compute_daily_returns(get_daily_closes(bronze_df))
    point = struct(unix_date("day").alias("position"), "log_return")
    vectors = returns.groupBy("id").agg(
        sort_array(collect_list(point)).alias("points"),
        sqrt(F.sum(col("log_return") * col("log_return"))).alias("length"),
    )
    return vectors.filter((size("points") >= min_returns) & (col("length") > 0)).select(
        "id",
        col("points.position").alias("positions"),
        transform("points.log_return", lambda value: value / col("length")).alias(
            "values"
        ),
    )
