"""Sessionization of each coin's quotes into periods of continuous coverage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from marketlayers.functions.frames import preceding_frame
from marketlayers.functions.times import DAY, HOUR, floor_micros, micros_between
from marketlayers.operators.series import get_valid_quotes
from marketlayers.schema import LONG, STRING, TIMESTAMP, build_schema
from marketlayers.sources.lake import Lake
from marketlayers.sources.table import (
    Table,
    partition_by_day,
    format_day_partition,
    parse_day_partition,
)
from marketlayers.streaming.runner import start_stream_writer

# Small-cap coins are fetched once a day, so a longer gap means a daily sweep missed the coin.
MAX_GAP = 36 * HOUR

_OBSERVATION_SCHEMA = build_schema(id=STRING, observed_at=TIMESTAMP)
_SESSION_SCHEMA = build_schema(
    id=STRING, started_at=TIMESTAMP, last_seen_at=TIMESTAMP, snapshots=LONG
)


def coverage_sessions(lake: Lake) -> Table:
    """Return the sessions table, partitioned by each session's last day.

    A session is open until it is more than `MAX_GAP` behind the latest quote of any coin.
    """
    schema = build_schema(_SESSION_SCHEMA, is_open=BooleanType(), batch_id=LONG)
    return lake.table(
        "coverage/periods",
        schema,
        partition_by_day("last_seen_at"),
        ["id"],
        durable=True,
    )


def _register_observations(
    observations: DataFrame, batch_id: int, lake: Lake
) -> tuple[DataFrame, list[str]]:
    """Store the observations. Return those new in this batch, and all input partitions."""
    schema = build_schema(_OBSERVATION_SCHEMA, batch_id=LONG)
    table = lake.table(
        "coverage/seen", schema, partition_by_day("observed_at"), ["observed_at"]
    )
    incoming = observations.distinct().withColumn("batch_id", lit(batch_id))
    partitions = table.insert_new(incoming, _OBSERVATION_SCHEMA.names)
    return table.read(partitions).filter(col("batch_id") == batch_id), partitions


def _build_partial_sessions(observations: DataFrame) -> DataFrame:
    """Aggregate observations into partial sessions using tumbling windows of `MAX_GAP`.

    A window of that length cannot contain a gap long enough to end a session.
    """
    return (
        observations.groupBy("id", floor_micros("observed_at", MAX_GAP))
        .agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("last_seen_at"),
            count("*").alias("snapshots"),
        )
        .select(*_SESSION_SCHEMA.names)
    )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions that overlap or are at most `MAX_GAP` apart.

    Each coin has at most about one partial session per day.
    """
    window = Window.partitionBy("id").orderBy("started_at")
    previous_end = F.max("last_seen_at").over(preceding_frame(window))
    return (
        partial_sessions.withColumn(
            "after_gap", micros_between(previous_end, "started_at") > MAX_GAP
        )
        .withColumn("session", count_if("after_gap").over(window))
        .groupBy("id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("snapshots").alias("snapshots"),
        )
    )


def _store(batch: DataFrame, batch_id: int, lake: Lake) -> None:
    """Rewrite the sessions recent enough to be extended or closed by this batch."""
    observations, batch_partitions = _register_observations(batch, batch_id, lake)
    if not batch_partitions:
        return
    table = coverage_sessions(lake)
    existing_partitions = table.folders()
    lookback = timedelta(days=MAX_GAP // DAY + 1)
    min_partition = format_day_partition(
        parse_day_partition(min([*batch_partitions, *existing_partitions[-1:]]))
        - lookback
    )
    affected_partitions = [
        name for name in existing_partitions if name >= min_partition
    ]
    existing_sessions = table.read(affected_partitions)
    partial_sessions = existing_sessions.select(*_SESSION_SCHEMA.names)
    # On a retry, this batch's observations may already have been counted.
    if existing_sessions.filter(col("batch_id") == batch_id).isEmpty():
        partial_sessions = partial_sessions.unionByName(
            _build_partial_sessions(observations)
        )
    idle_micros = micros_between(
        "last_seen_at", partial_sessions.agg(F.max("last_seen_at")).scalar()
    )
    status_cols = {"is_open": idle_micros <= MAX_GAP, "batch_id": lit(batch_id)}
    table.rebuild(
        _merge_sessions(partial_sessions).withColumns(status_cols), affected_partitions
    )


def start_coverage(
    bronze: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Update coverage sessions incrementally. A late quote may extend a session or merge two."""
    observations = get_valid_quotes(bronze).select(*_OBSERVATION_SCHEMA.names)
    return start_stream_writer(observations, _store, lake, "coverage_periods", interval)
