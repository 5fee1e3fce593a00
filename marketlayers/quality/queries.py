"""Entry points that run the data quality checks on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlayers.quality import (
    completeness,
    deliveries,
    feed,
    fetches,
    listing,
    prices,
)
from marketlayers.sources.inputs import (
    BRONZE_QUOTES,
    LAKE_OBJECTS,
    LATE_QUOTES,
    MARKET_RESPONSES,
)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types that the feed sent each day.

    Ingest silently turns a dropped or retyped field into nulls, so this check is what surfaces
    schema drift.
    """
    return feed.detect_schema_drift(MARKET_RESPONSES.read(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed fetches and when the feed recovered.

    Unlike `collection_gaps`, this distinguishes a feed outage from an idle collector.
    """
    return fetches.find_feed_outages(MARKET_RESPONSES.read(spark, data_dir))


def unanswered_coin_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins requested by id but missing from a valid response."""
    return fetches.find_missing_coins(MARKET_RESPONSES.read(spark, data_dir))


def late_quote_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily inserts, updates and deletes that merging late quotes would cause."""
    late_quotes = LATE_QUOTES.read(spark, data_dir)
    return deliveries.late_quote_effects(
        late_quotes, BRONZE_QUOTES.read(spark, data_dir)
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct values and min/max per day and payload column.

    Uses all raw rows, so that feed changes are visible before cleaning hides them.
    """
    return feed.profile_columns(BRONZE_QUOTES.read(spark, data_dir))


def repeated_coins_in_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins with exact or conflicting duplicates within a snapshot.

    Cleaning does not deduplicate, so gold double-counts them. `variants` is 1 for exact duplicates.
    """
    return feed.find_duplicate_coins(BRONZE_QUOTES.read(spark, data_dir))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between snapshots.

    The snapshot sizes before and after a gap show whether collection fully recovered.
    """
    return feed.find_collection_gaps(BRONZE_QUOTES.read(spark, data_dir))


def daily_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of listed coins that were quoted each day.

    Polling continues when the daily sweep fails, so `collection_gaps` finds no gap even though that
    day's totals and ranks omit most of the market. A coin counts as listed from its first quote
    until three days after its last.
    """
    return completeness.market_coverage(BRONZE_QUOTES.read(spark, data_dir))


def approx_quote_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate daily median and tail quantiles of quote age at fetch time.

    Age is the number of seconds from the feed's update time to the fetch. A rising tail means that
    the feed is serving stale prices.
    """
    return feed.quote_age_quantiles(BRONZE_QUOTES.read(spark, data_dir))


def latest_gold_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the file with the greatest key is the latest upload, per gold table and day.

    A reader of the collector's store picks the greatest key, but a day's files have random names.
    `is_stale` flags the days on which that reader gets outdated data.
    """
    return listing.compare_latest_gold_files(LAKE_OBJECTS.read(spark, data_dir))


def missing_layer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files per layer and day, and report the first layer an aborted or skipped run missed.

    Days with no files are included. Use the result to find the days to backfill.
    """
    return listing.find_missing_layer_days(LAKE_OBJECTS.read(spark, data_dir))


def gold_publication_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily latency from bronze uploads to the next gold top 20 publication."""
    return listing.compute_publication_delays(LAKE_OBJECTS.read(spark, data_dir))


def reconcile_bronze_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze files that are missing, empty or in the wrong date partition.

    Rows are joined to the listing on object id. A partition-pruned scan would miss a misfiled file.
    """
    objects = LAKE_OBJECTS.read(spark, data_dir)
    return listing.reconcile_bronze(BRONZE_QUOTES.read(spark, data_dir), objects)


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two days or more in which a coin's price did not change.

    A run needs at least three observations. These prices pass cleaning, but usually mean that the
    feed has stopped pricing the coin.
    """
    return prices.find_stale_price_runs(BRONZE_QUOTES.read(spark, data_dir))


def isolated_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices more than double, or less than half, both the previous and next price.

    These outliers pass cleaning and distort highs, lows and returns.
    """
    return prices.find_isolated_spikes(BRONZE_QUOTES.read(spark, data_dir))


def reported_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed's 24-hour change against the price stored a day earlier.

    Gold publishes the change unvalidated. `disagrees` flags differences above one percentage point.
    """
    return prices.reported_change_audit(BRONZE_QUOTES.read(spark, data_dir))


def market_cap_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each coin's market cap against price times circulating supply.

    Market cap determines the ranking. A quote is a mismatch if it deviates by more than 5%.
    """
    return prices.market_cap_consistency(BRONZE_QUOTES.read(spark, data_dir))


def gold_rounding_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers whose published price is off by more than 0.1% because gold rounds to cents.

    The dashboard shows the rounded price to four decimals; prices under half a cent show as zero.
    """
    return prices.find_rounding_errors(BRONZE_QUOTES.read(spark, data_dir))
