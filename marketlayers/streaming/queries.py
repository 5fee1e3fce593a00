"""Queries that run each streaming job over all available data in an input directory.

Each uses the lake at `root`, resuming from its checkpoint, or creates a new lake in the shared
directory if `root` is omitted. It returns the contents of the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlayers.functions.times import ingested_at
from marketlayers.schema import PAYLOAD_SCHEMA, SNAPSHOT_COL, STATISTICS_SCHEMA
from marketlayers.sources.inputs import BRONZE_QUOTES, LAKE_OBJECTS, MARKET_RESPONSES
from marketlayers.sources.lake import Lake
from marketlayers.streaming import (
    alerts,
    coverage,
    layers,
    statistics,
    updates,
    uploads,
)


def stream_responses_to_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest, deduplicate and clean responses as they arrive, and return the silver table.

    Failed responses are quarantined without stopping the stream.
    """
    lake = Lake(spark, root)
    layers.start_ingest(
        MARKET_RESPONSES.stream(spark, data_dir), lake
    ).awaitTermination()
    fetched_at = ingested_at().alias("fetched_at")
    return lake.silver.read().select("response_id", fetched_at, *PAYLOAD_SCHEMA.names)


def stream_market_stats(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each snapshot's market statistics, updated incrementally as its files arrive.

    A sweep's files can arrive days apart, so a snapshot always accepts late rows.
    """
    lake = Lake(spark, root)
    statistics.start_market_stats(
        BRONZE_QUOTES.stream(spark, data_dir), lake
    ).awaitTermination()
    return (
        statistics.live_market_stats_table(lake)
        .read()
        .select(SNAPSHOT_COL, *STATISTICS_SCHEMA.names)
    )


def stream_live_top20(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the live top 20, based on each coin's latest quote.

    Most fetches contain only a few coins, so no single snapshot gives this view. Coins more than
    24 hours behind the latest quote are excluded.
    """
    lake = Lake(spark, root)
    layers.start_live_board(
        BRONZE_QUOTES.stream(spark, data_dir), lake
    ).awaitTermination()
    return layers.live_leaderboard_table(lake).read()


def stream_distinct_updates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the feed's price updates, deduplicated across polls.

    The deduplication key is coin, update time and price. Update times that cannot be parsed or
    are over 24 hours from the fetch time are treated as invalid.
    """
    lake = Lake(spark, root)
    updates.start_distinct_updates(
        BRONZE_QUOTES.stream(spark, data_dir), lake
    ).awaitTermination()
    return updates.price_updates_table(lake).read()


def stream_hourly_candles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return hourly candles, using the feed's update time as event time.

    Quotes whose update time cannot be parsed or is over two hours from the fetch time go to a
    side table.
    """
    lake = Lake(spark, root)
    updates.start_hourly_candles(
        BRONZE_QUOTES.stream(spark, data_dir), lake
    ).awaitTermination()
    return updates.hourly_candles(lake).read()


def stream_price_jump_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replay the history in time order and return an alert for every price move of 10% or more.

    Each observation is compared with the coin's previous one, regardless of its age.
    """
    lake = Lake(spark, root)
    alerts.replay_history(BRONZE_QUOTES.read(spark, data_dir), lake)
    return alerts.price_alerts(lake).read()


def stream_coverage_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each coin's sessions of continuous quote coverage, flagging those still open.

    A gap of more than 36 hours ends a session, so a coin with no open session is inactive.
    """
    lake = Lake(spark, root)
    coverage.start_coverage(
        BRONZE_QUOTES.stream(spark, data_dir), lake
    ).awaitTermination()
    return coverage.coverage_sessions(lake).read().drop("batch_id")


def stream_upload_delays(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the bronze files that landed more than one dashboard refresh after their fetch.

    Rows and storage notifications are joined regardless of arrival order. Reported delays range
    from five minutes to seven days.
    """
    lake = Lake(spark, root)
    bronze = BRONZE_QUOTES.stream(spark, data_dir)
    notifications = LAKE_OBJECTS.stream(spark, data_dir)
    uploads.start_upload_delays(bronze, notifications, lake).awaitTermination()
    return uploads.read_upload_delays(lake)
