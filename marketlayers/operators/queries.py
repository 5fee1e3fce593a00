"""Standalone queries that apply each layer operator to every snapshot in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from marketlayers.functions import formatting
from marketlayers.functions.times import ingested_at
from marketlayers.operators import bronze, gold, silver, views
from marketlayers.operators.responses import validate_responses, deduplicate_responses
from marketlayers.schema import CHANGE_24H, SNAPSHOT_COL
from marketlayers.sources.inputs import BRONZE_QUOTES, MARKET_RESPONSES, TEXT_QUOTES

_PER_SNAPSHOT = (SNAPSHOT_COL,)


def _load_fetched_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    validated_df = validate_responses(
        deduplicate_responses(MARKET_RESPONSES.read(spark, data_dir))
    )
    metadata_columns = ("response_id", "fetched_at")
    return bronze.conform_to_schema(
        validated_df.select(*metadata_columns, inline("coins")), by=metadata_columns
    )


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.build_silver(BRONZE_QUOTES.read(spark, data_dir))


def _load_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.build_top(_load_silver(spark, data_dir), by=_PER_SNAPSHOT)


def select_known_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the payload columns from bronze."""
    return bronze.select_known_columns(BRONZE_QUOTES.read(spark, data_dir))


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every coin in the valid responses with its ingestion timestamp."""
    coins = _load_fetched_coins(spark, data_dir)
    return bronze.add_ingestion_timestamp(coins, col("fetched_at")).select(
        "response_id", "id", SNAPSHOT_COL
    )


def build_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze from the valid responses without writing it."""
    coins = _load_fetched_coins(spark, data_dir)
    return bronze.build_bronze(coins, col("fetched_at"), ["response_id"])


def add_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date partition columns and snapshot id for every bronze row."""
    quotes = BRONZE_QUOTES.read(spark, data_dir).select(SNAPSHOT_COL, "id")
    return bronze.add_date_partitions(quotes, ingested_at())


def market_first_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins to track in each snapshot: the top 100 by market cap."""
    page_df = bronze.get_market_page(
        BRONZE_QUOTES.read(spark, data_dir), by=_PER_SNAPSHOT
    )
    return page_df.select(
        SNAPSHOT_COL, "position", "id", "symbol", "name", "market_cap"
    )


def market_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 2 of each snapshot's market listing, with 20 coins per page."""
    page_df = bronze.get_market_page(
        BRONZE_QUOTES.read(spark, data_dir), per_page=20, page=2, by=_PER_SNAPSHOT
    )
    return page_df.select(
        SNAPSHOT_COL, "position", "id", "symbol", "name", "market_cap"
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that have a price and a market cap."""
    return silver.drop_incomplete(BRONZE_QUOTES.read(spark, data_dir))


def cast_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the four measures in the string-typed snapshots to numeric types."""
    return silver.cast_numerics(TEXT_QUOTES.read(spark, data_dir))


def keep_positive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows with a positive price."""
    return silver.keep_positive_prices(BRONZE_QUOTES.read(spark, data_dir))


def uppercase_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uppercase ticker symbol of every bronze row."""
    quotes = BRONZE_QUOTES.read(spark, data_dir)
    return silver.uppercase_symbol(quotes).select(SNAPSHOT_COL, "id", "symbol")


def parse_last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `last_updated` as a timestamp for every bronze row."""
    quotes = BRONZE_QUOTES.read(spark, data_dir)
    return silver.parse_last_updated(quotes).select(SNAPSHOT_COL, "id", "last_updated")


def stamp_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a processing timestamp to every bronze row, set to its ingestion time."""
    quotes = BRONZE_QUOTES.read(spark, data_dir).select(SNAPSHOT_COL, "id")
    return silver.stamp_processed(quotes, ingested_at())


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver for all snapshots without writing it. Processing time is the ingestion time."""
    return silver.build_silver(BRONZE_QUOTES.read(spark, data_dir), ingested_at()).drop(
        "object_id"
    )


def silver_from_text_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the snapshots whose numeric values were stored as strings."""
    return silver.build_silver(TEXT_QUOTES.read(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot's rows before and after cleaning, and the rows dropped by each rule."""
    return silver.layer_row_counts(BRONZE_QUOTES.read(spark, data_dir), _PER_SNAPSHOT)


def select_summary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the published columns from silver."""
    return gold.select_summary_columns(_load_silver(spark, data_dir), _PER_SNAPSHOT)


def top_by_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's top 20 coins by market cap, with unrounded measures."""
    return gold.top_by_market_cap(
        select_summary_columns(spark, data_dir), by=_PER_SNAPSHOT
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the price and 24-hour change of every silver row to two decimals."""
    return gold.round_measures(select_summary_columns(spark, data_dir))


def market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's market statistics without writing them."""
    return gold.compute_snapshot_stats(
        BRONZE_QUOTES.read(spark, data_dir), _PER_SNAPSHOT
    )


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot's top 20 coins with its market-wide statistics."""
    top_df, stats_df = gold.build_gold(_load_silver(spark, data_dir), by=_PER_SNAPSHOT)
    return top_df.join(stats_df, SNAPSHOT_COL)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five bronze rows by market cap."""
    return views.preview(BRONZE_QUOTES.read(spark, data_dir))


def price_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices of the headline symbols in each snapshot's top 20."""
    return views.price_by_symbol(_load_top(spark, data_dir), by=_PER_SNAPSHOT)


def count_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coins with a positive 24-hour change in each snapshot's top 20."""
    return views.count_gainers(_load_top(spark, data_dir), _PER_SNAPSHOT)


def mean_top_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean 24-hour change of each snapshot's top 20."""
    return views.mean_top_change(_load_top(spark, data_dir), _PER_SNAPSHOT)


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's headline metrics as formatted strings."""
    return views.headline_metrics(_load_top(spark, data_dir), _PER_SNAPSHOT)


def headline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's headline metrics as numeric values."""
    return views.headline_figures(_load_top(spark, data_dir), _PER_SNAPSHOT)


def market_cap_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market cap chart data for each snapshot."""
    return views.market_cap_series(_load_top(spark, data_dir), by=_PER_SNAPSHOT)


def change_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour change chart data for each snapshot."""
    return views.change_series(_load_top(spark, data_dir), _PER_SNAPSHOT)


def display_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted dashboard table for each snapshot, with display column names."""
    return views.display_table(_load_top(spark, data_dir), _PER_SNAPSHOT)


def to_billions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every silver market cap to billions."""
    billions = formatting.to_billions(col("market_cap"))
    return _load_silver(spark, data_dir).select(
        SNAPSHOT_COL, "id", billions.alias("market_cap_billions")
    )


def format_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the published prices and market caps using the dashboard's three USD formats."""
    return _load_top(spark, data_dir).select(
        SNAPSHOT_COL,
        "position",
        formatting.format_usd(col("current_price"), 2).alias("headline_price"),
        formatting.format_usd(col("current_price"), 4).alias("price_usd"),
        formatting.format_usd(col("market_cap"), 0).alias("market_cap_usd"),
    )


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every published 24-hour change as a percentage string."""
    formatted_change = formatting.format_percent(col(CHANGE_24H))
    return _load_top(spark, data_dir).select(
        SNAPSHOT_COL, "position", formatted_change.alias("change_24h")
    )
