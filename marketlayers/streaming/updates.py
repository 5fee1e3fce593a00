"""Streaming jobs for deduplicated price updates and hourly candles, keyed by feed update time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from marketlayers.analytics.prices import ohlc_aggregates
from marketlayers.functions.times import HOUR, floor_micros, micros_between, parse_iso
from marketlayers.operators.keys import semi_join
from marketlayers.operators.series import get_valid_quotes
from marketlayers.runtime import cached
from marketlayers.schema import (
    BRONZE_SCHEMA,
    CHANGE_24H,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from marketlayers.sources.lake import Lake
from marketlayers.sources.table import Table, partition_by_day
from marketlayers.streaming.runner import start_stream_writer

# Maximum difference in hours, in either direction, between a quote's update time and fetch time.
UPDATE_TOLERANCE_HOURS = 24
CANDLE_TOLERANCE_HOURS = 2

_UPDATE_SCHEMA = build_schema(id=STRING, updated_at=TIMESTAMP, current_price=DOUBLE)
_CANDLE_SCHEMA = build_schema(
    id=STRING,
    hour_start=TIMESTAMP,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    updates=LONG,
)


def price_updates_table(lake: Lake) -> Table:
    return lake.table(
        "price_updates", _UPDATE_SCHEMA, partition_by_day("updated_at"), ["updated_at"]
    )


def hourly_candles(lake: Lake) -> Table:
    sort_cols = ["id", "hour_start"]
    return lake.table(
        "candles/hourly",
        _CANDLE_SCHEMA,
        partition_by_day("hour_start"),
        sort_cols,
        durable=True,
    )


def rejected_quotes(lake: Lake) -> Table:
    """Return the table of quotes excluded from candles, partitioned by batch for idempotent retries."""
    schema = build_schema(BRONZE_SCHEMA, reason=STRING, batch_id=LONG)
    return lake.table("candles/set_aside", schema, lambda: {"batch": col("batch_id")})


def _validate_quote_times(bronze: DataFrame, tolerance_hours: int) -> DataFrame:
    """Return valid quotes with `updated_at` and a rejection `reason`.

    `reason` is null when the update time is within `tolerance_hours` of the fetch time.
    """
    age = micros_between("updated_at", "observed_at")
    reason = when(F.abs(age) <= tolerance_hours * HOUR, None).otherwise(
        when(age > 0, "too_late")
        .when(age < 0, "in_the_future")
        .otherwise("no_update_time")
    )
    return (
        get_valid_quotes(bronze)
        .withColumnsRenamed({"price": "current_price", "change_24h": CHANGE_24H})
        .withColumn("updated_at", parse_iso(col("last_updated")))
        .withColumn("reason", reason)
    )


def _write_updates_batch(batch: DataFrame, _batch_id: int, lake: Lake) -> None:
    price_updates_table(lake).insert_new(batch.distinct(), _UPDATE_SCHEMA.names)


def start_distinct_updates(
    bronze: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append price updates, deduplicated by coin, update time and price across polls and batches."""
    valid_df = _validate_quote_times(bronze, UPDATE_TOLERANCE_HOURS).filter(
        col("reason").isNull()
    )
    updates_df = valid_df.select(*_UPDATE_SCHEMA.names)
    return start_stream_writer(
        updates_df, _write_updates_batch, lake, "distinct_updates", interval
    )


def _deduplicate_by_max_price(quotes_df: DataFrame) -> DataFrame:
    return quotes_df.groupBy("id", "updated_at").agg(
        F.max("current_price").alias("current_price")
    )


def _hour_start() -> Column:
    return timestamp_micros(floor_micros("updated_at", HOUR)).alias("hour_start")


def _build_candles(updates_df: DataFrame) -> DataFrame:
    """Aggregate updates into hourly OHLC candles. Expects one row per coin and update time."""
    ohlc_cols = ohlc_aggregates("updated_at", "current_price")
    return updates_df.groupBy("id", _hour_start()).agg(
        *ohlc_cols, count("*").alias("updates")
    )


def _merge_with_stored_updates(
    incoming_df: DataFrame, affected_keys_df: DataFrame, updates_table: Table
) -> DataFrame:
    """Merge incoming updates with the stored updates for the affected coins and hours."""
    if not updates_table.exists():
        return incoming_df
    hour_start = floor_micros("updated_at", HOUR)
    partition_col = updates_table.folder_name()
    partitions, start_micros, end_micros = incoming_df.agg(
        collect_set(partition_col), F.min(hour_start), F.max(hour_start) + HOUR
    ).first()
    if set(partitions).isdisjoint(updates_table.folders()):
        return incoming_df
    # Files are sorted by time, so this range filter skips most of a day's row groups.
    time_bounds = (
        timestamp_micros(lit(micros)) for micros in (start_micros, end_micros)
    )
    in_range_df = updates_table.read(partitions).filter(
        col("updated_at").between(*time_bounds)
    )
    stored_df = semi_join(in_range_df.select("*", _hour_start()), affected_keys_df)
    return _deduplicate_by_max_price(
        incoming_df.unionByName(stored_df.select(*_UPDATE_SCHEMA.names))
    )


def _write_candles_batch(batch: DataFrame, batch_id: int, lake: Lake) -> None:
    updates_table = lake.table(
        "candles/updates",
        _UPDATE_SCHEMA,
        partition_by_day("updated_at"),
        ["updated_at"],
    )
    # Scan the batch once. Only rejected quotes retain columns beyond the update schema.
    full_record = struct(
        "reason", *(name for name in BRONZE_SCHEMA.names if name in batch.columns)
    )
    quotes_df = batch.select(
        *_UPDATE_SCHEMA.names,
        when(col("reason").isNotNull(), full_record).alias("aside"),
    )
    valid_df = quotes_df.filter(col("aside").isNull())
    rejected_df = quotes_df.filter(col("aside").isNotNull()).select("aside.*")

    with cached(quotes_df), cached(_deduplicate_by_max_price(valid_df)) as incoming_df:
        rejected_quotes(lake).overwrite_folders(
            rejected_df.withColumn("batch_id", lit(batch_id))
        )
        affected_keys_df = incoming_df.select("id", _hour_start()).distinct()
        # This lists the stored files before the insert, so this batch's files are not read back.
        merged_df = _merge_with_stored_updates(
            incoming_df, affected_keys_df, updates_table
        )
        partitions = updates_table.insert_new(incoming_df, _UPDATE_SCHEMA.names)
        quotes_df.unpersist()
        if partitions:
            hourly_candles(lake).replace(affected_keys_df, _build_candles(merged_df))


def start_hourly_candles(
    bronze: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Upsert hourly candles by update time, including hours still in progress.

    A later batch can raise an update's price and therefore a candle's low, which a running
    minimum could not reflect. Updates are stored so that the candles affected by each batch
    can be recomputed from them.
    """
    quotes_df = _validate_quote_times(bronze, CANDLE_TOLERANCE_HOURS)
    return start_stream_writer(
        quotes_df, _write_candles_batch, lake, "hourly_candles", interval
    )
