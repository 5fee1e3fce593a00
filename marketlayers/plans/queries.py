"""Batch jobs that run on a directory of input tables.

Each job writes to the lake at `root`, where it is safe to rerun, or to a new lake in the shared
directory if `root` is omitted. Results are read back from that lake.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlayers.operators.bronze import get_snapshot_keys
from marketlayers.operators.responses import validate_responses, extract_quotes
from marketlayers.plans import (
    current_quotes,
    inventory,
    late_quotes,
    refresh,
    transform,
)
from marketlayers.plans.catch_up import catch_up
from marketlayers.plans.compaction import compact, summarise_compaction
from marketlayers.plans.daily_reports import store_closes
from marketlayers.plans.dashboard import Dashboard
from marketlayers.plans.ingest import ingest
from marketlayers.plans.quarantine import quarantine_quotes, quarantine_responses
from marketlayers.schema import (
    BRONZE_SCHEMA,
    CHANGE_24H,
    SILVER_SCHEMA,
    SNAPSHOT_COL,
    STATISTICS_SCHEMA,
    SUMMARY_SCHEMA,
)
from marketlayers.sources.inputs import (
    BRONZE_QUOTES,
    LAKE_OBJECTS,
    LATE_QUOTES,
    MARKET_RESPONSES,
)
from marketlayers.sources.lake import Lake
from marketlayers.sources.table import format_day_partition


def ingest_responses_to_bronze(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the saved responses and return the stored bronze rows.

    Responses are deduplicated and must have status 200 and a JSON array of objects; the rest are
    quarantined. Known fields are typed but not cleaned, so silver can always be rebuilt.
    """
    lake = Lake(spark, root)
    ingest(MARKET_RESPONSES.read(spark, data_dir), lake)
    return lake.bronze.read().select("response_id", *BRONZE_SCHEMA.names)


def transform_latest_bronze(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Transform the most recently uploaded snapshot and return its stored top 20.

    This job runs after a fetch. It reads the snapshot's rows from all of its files, writes silver
    and both gold tables, and logs row counts and five-row previews.
    """
    lake = Lake(spark, root)
    bronze = BRONZE_QUOTES.read(spark, data_dir)
    snapshot = transform.find_last_uploaded_snapshot(
        bronze, LAKE_OBJECTS.read(spark, data_dir)
    )
    transform.transform_snapshot(bronze, snapshot, lake)
    top = lake.top20.read([format_day_partition(date.fromisoformat(snapshot[:10]))])
    return top.filter(col(SNAPSHOT_COL) == snapshot).select(
        "position", *SUMMARY_SCHEMA.names
    )


def refresh_all_layers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the full pipeline and summarise each layer for every valid response.

    The ingest and transform steps run in order, and a failure aborts the run. Counts and statistics
    come from the stored files, so they reflect what was actually written.
    """
    lake = Lake(spark, root)
    refresh.refresh_layers(MARKET_RESPONSES.read(spark, data_dir), lake)
    return inventory.summarise_by_snapshot(lake)


def refresh_layers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the full pipeline and return the stored top 20 for every valid response."""
    lake = Lake(spark, root)
    refresh.refresh_layers(MARKET_RESPONSES.read(spark, data_dir), lake)
    return lake.top20.read()


def _build_dashboard(spark: SparkSession, data_dir: str, root: str | None) -> Dashboard:
    lake = Lake(spark, root)
    latest_snapshot = transform.get_latest_snapshot(BRONZE_QUOTES.read(spark, data_dir))
    lake.write_gold(transform.build_gold_from_bronze(latest_snapshot, lake))
    return Dashboard.load(lake)


def dashboard_headline(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the four headline metrics for the latest snapshot as strings.

    The metrics are the BTC and ETH prices, and the gainer count and mean change for the top 20.
    The price is null for a ticker outside the top 20.
    """
    return _build_dashboard(spark, data_dir, root).headline()


def dashboard_charts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the market cap and 24-hour change bar chart data for the latest snapshot.

    The first chart has the ten largest coins in billions by name, the second all 20 by ticker.
    """
    return _build_dashboard(spark, data_dir, root).charts()


def dashboard_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the formatted top 20 for the latest snapshot.

    `Dashboard.table` returns the same rows, sorted and with display column headers.
    """
    return _build_dashboard(spark, data_dir, root).rows()


def backfill_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill silver for the full history and return the stored rows.

    Rows need a positive price and a market cap of any value. Duplicates and null ids are kept, and
    unparseable update times become null. Run this to bootstrap a lake or after changing the
    cleaning rules.
    """
    lake = Lake(spark, root)
    transform.store_silver(BRONZE_QUOTES.read(spark, data_dir), lake)
    return lake.silver.read().select(*SILVER_SCHEMA.names)


def backfill_gold_top20(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the top 20 for every snapshot and return the stored rows.

    Market cap ties are broken by ticker, name and then the numeric columns, so reruns are
    deterministic. Price and change are rounded to two decimals after ranking.
    """
    lake = Lake(spark, root)
    bronze = BRONZE_QUOTES.read(spark, data_dir)
    lake.top20.replace(
        get_snapshot_keys(bronze), transform.build_gold_from_bronze(bronze, lake).top
    )
    return lake.top20.read().drop("response_id")


def backfill_gold_market_stats(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the market statistics for every snapshot and return the stored rows.

    Statistics cover all silver rows, unrounded. A snapshot with no valid quotes still gets a row.
    """
    lake = Lake(spark, root)
    bronze = BRONZE_QUOTES.read(spark, data_dir)
    lake.market_stats.replace(
        get_snapshot_keys(bronze), transform.build_gold_from_bronze(bronze, lake).stats
    )
    return lake.market_stats.read().select(SNAPSHOT_COL, *STATISTICS_SCHEMA.names)


def resume_stopped_transform(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run a transform that stops before gold, resume it, and return a daily summary of the layers.

    The second run detects pending work from the stored tables alone and does not rewrite the
    silver data from the first run.
    """
    lake = Lake(spark, root)
    bronze = BRONZE_QUOTES.read(spark, data_dir)
    catch_up(bronze, lake, silver_only=True)
    catch_up(bronze, lake)
    return inventory.summarise_by_day(lake)


def merge_late_quotes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge late quotes into silver and return the stored rows.

    The latest delivery per snapshot and coin is upserted, replacing all rows for that quote. If it
    fails cleaning, the quote is deleted. `delivery_id` is null for unaffected rows.
    """
    lake = Lake(spark, root)
    transform.store_silver(BRONZE_QUOTES.read(spark, data_dir), lake)
    late_quotes.merge_into_silver(LATE_QUOTES.read(spark, data_dir), lake)
    measure_cols = ("current_price", "market_cap", "total_volume", CHANGE_24H)
    return lake.silver.read().select(
        SNAPSHOT_COL, "id", "symbol", "name", *measure_cols, "delivery_id"
    )


def restate_gold_after_late_quotes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Restate gold for the snapshots affected by late quotes and return their statistics.

    Restating overwrites only those snapshots in both gold tables. The `previous_` columns hold the
    values from unrevised bronze, to show how much the published numbers changed.
    """
    lake = Lake(spark, root)
    bronze = BRONZE_QUOTES.read(spark, data_dir)
    lake.write_gold(transform.build_gold_from_bronze(bronze, lake))
    restated = late_quotes.restate_gold(LATE_QUOTES.read(spark, data_dir), bronze, lake)
    return restated.drop("response_id")


def upsert_current_quotes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the saved responses on top of the history and return each coin's latest quote.

    Consumers can then read current prices without scanning the history. `outcome` records whether
    the coin was inserted, updated, or kept because the responses had no newer quote.
    """
    lake = Lake(spark, root)
    current_quotes.bootstrap_current_quotes(BRONZE_QUOTES.read(spark, data_dir), lake)
    incoming_quotes = extract_quotes(
        validate_responses(MARKET_RESPONSES.read(spark, data_dir))
    )
    current_quotes.upsert_quotes(incoming_quotes, lake)
    return current_quotes.current_quotes_table(lake).read()


def store_daily_closes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store and return the last valid quote per coin and day.

    The daily reports produce the same results from this table as from the much larger bronze table.
    """
    return store_closes(BRONZE_QUOTES.read(spark, data_dir), Lake(spark, root)).read()


def quarantine_failed_responses(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine and return the responses that need refetching, each with its failure reason.

    Reasons are checked in this order: no_response, bad_status, empty_body, malformed_json,
    wrong_shape and no_coins. The stored table also keeps the response bodies.
    """
    responses = MARKET_RESPONSES.read(spark, data_dir)
    return quarantine_responses(responses, Lake(spark, root)).read().drop("body")


def quarantine_dropped_quotes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine and return the bronze rows that fail cleaning, each with the rule it failed.

    They are stored unchanged, and together with silver they account for every bronze row.
    """
    return quarantine_quotes(
        BRONZE_QUOTES.read(spark, data_dir), Lake(spark, root)
    ).read()


def compact_bronze_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compact the full bronze history and return row and file counts per day.

    One small file per fetch slows down every scan. The compacted copy has a few large files per day
    and is validated against the source, which is not modified.
    """
    return summarise_compaction(
        compact(BRONZE_QUOTES.read(spark, data_dir), Lake(spark, root))
    )
