"""Detect bronze files uploaded to the object store too late for the dashboard refresh."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from marketlayers.functions.times import ingested_at, seconds_between
from marketlayers.operators.keys import semi_join
from marketlayers.runtime import cached
from marketlayers.schema import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from marketlayers.sources.lake import Lake
from marketlayers.sources.table import (
    Table,
    partition_by_day,
    by_ingestion_month,
    format_day_partition,
    parse_day_partition,
)
from marketlayers.streaming.runner import start_stream_writer

# The dashboard refresh interval, and the maximum delay still reported as a late upload.
REFRESH_SECONDS = 300
MAX_DELAY_DAYS = 7

_FETCH_SCHEMA = build_schema(object_id=LONG, ingestion_timestamp=STRING)
_NOTIFICATION_SCHEMA = build_schema(
    object_id=LONG, object_key=STRING, last_modified=TIMESTAMP
)
_DELAY_SCHEMA = build_schema(_FETCH_SCHEMA, _NOTIFICATION_SCHEMA, delay_seconds=DOUBLE)


def _delays_table(lake: Lake) -> Table:
    return lake.table("uploads/delays", _DELAY_SCHEMA, by_ingestion_month)


def _partitions_within_max_delay(partitions: Iterable[str], direction: int) -> set[str]:
    """Return the day partitions up to `MAX_DELAY_DAYS` after (1) or before (-1) any of `partitions`."""
    offsets = [timedelta(days=direction * days) for days in range(MAX_DELAY_DAYS + 1)]
    return {
        format_day_partition(parse_day_partition(partition) + offset)
        for partition in partitions
        for offset in offsets
    }


def _store(batch: DataFrame, _batch_id: int, lake: Lake) -> None:
    fetches_table = lake.table("uploads/fetches", _FETCH_SCHEMA)
    notifications_table = lake.table(
        "uploads/notices",
        _NOTIFICATION_SCHEMA,
        partition_by_day("last_modified"),
        ["object_id"],
    )
    with cached(batch.distinct()) as incoming_df:
        fetch_days, notification_days = (
            table.insert_new(
                incoming_df.filter(col("is_notice") == is_notification),
                table.schema.names,
            )
            for table, is_notification in (
                (fetches_table, False),
                (notifications_table, True),
            )
        )
        object_ids_df = incoming_df.select("object_id")
        delay = col("delay_seconds")
        fetches_df = fetches_table.read(
            {*fetch_days, *_partitions_within_max_delay(notification_days, -1)}
        )
        notifications_df = notifications_table.read(
            {*notification_days, *_partitions_within_max_delay(fetch_days, 1)}
        )
        delayed_df = (
            semi_join(fetches_df, object_ids_df)
            .join(semi_join(notifications_df, object_ids_df), "object_id")
            .withColumn(
                "delay_seconds", seconds_between(ingested_at(), "last_modified")
            )
            .filter((delay > REFRESH_SECONDS) & (delay <= MAX_DELAY_DAYS * 86_400))
        )
        _delays_table(lake).insert_new(delayed_df, _DELAY_SCHEMA.names)


def start_upload_delays(
    bronze: DataFrame, notifications: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Join incoming bronze rows with storage notifications and append each delayed file once.

    Both sides are stored in date-partitioned tables with one row per file, so either can arrive
    any time after the other. A batch reads only partitions within `MAX_DELAY_DAYS` of its own.
    """
    fetches_df = bronze.select(*_FETCH_SCHEMA.names, lit(False).alias("is_notice"))
    notifications_df = notifications.select(
        *_NOTIFICATION_SCHEMA.names, lit(True).alias("is_notice")
    )
    events_df = fetches_df.unionByName(
        notifications_df.dropna(subset=["last_modified"]), allowMissingColumns=True
    )
    return start_stream_writer(events_df, _store, lake, "uploads", interval)


def read_upload_delays(lake: Lake) -> DataFrame:
    return _delays_table(lake).read()
