"""Alerts on sudden price moves."""

from __future__ import annotations

import math
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_sub, lit
from pyspark.sql.streaming import StreamingQuery

from marketlayers.functions.times import ingestion_day, utc_date
from marketlayers.operators.keys import semi_join, anti_join
from marketlayers.operators.ranking import max_per_group
from marketlayers.operators.series import get_price_observations, get_valid_quotes
from marketlayers.operators.timeline import Timeline, previous_value
from marketlayers.runtime import cached, staged
from marketlayers.schema import DOUBLE, SNAPSHOT_COL, STRING, TIMESTAMP, build_schema
from marketlayers.sources.inputs import stream_parquet
from marketlayers.sources.lake import Lake
from marketlayers.sources.table import (
    Table,
    partition_by_day,
    partition_by_month,
    format_day_partition,
)
from marketlayers.streaming.carried import BatchStateStore
from marketlayers.streaming.runner import start_stream_writer

# Alert when the ratio of a price to the previous price is <= FALL or >= RISE.
FALL, RISE = 0.9, 1.1

_REQUIRED_COLUMNS = (SNAPSHOT_COL, "id", "current_price", "market_cap")
_OBSERVATION_SCHEMA = build_schema(id=STRING, observed_at=TIMESTAMP, price=DOUBLE)
_ALERT_SCHEMA = build_schema(
    _OBSERVATION_SCHEMA, previous_at=TIMESTAMP, previous_price=DOUBLE, ratio=DOUBLE
)


def price_alerts(lake: Lake) -> Table:
    partition_spec = partition_by_month("observed_at")
    return lake.table(
        "alerts/price_jumps",
        _ALERT_SCHEMA,
        partition_spec,
        ["observed_at"],
        durable=True,
    )


def _seen_prices_table(lake: Lake) -> Table:
    """Return the table of all processed prices, used to correct alerts when data arrives late."""
    return lake.table(
        "alerts/prices", _OBSERVATION_SCHEMA, partition_by_day("observed_at"), ["id"]
    )


def _last_prices_state(lake: Lake) -> BatchStateStore:
    return BatchStateStore(lake, "alerts/last_prices", _OBSERVATION_SCHEMA)


def _detect_price_jumps(prices: DataFrame) -> DataFrame:
    """Return observations that moved 10% or more from the previous one, unless `is_known`."""
    aggregations = {"price": F.max("price"), "is_known": bool_or("is_known")}
    return (
        Timeline.of(prices, "id", "observed_at", **aggregations)
        .scan(
            previous_at=previous_value(col("observed_at")),
            previous_price=previous_value(col("price")),
        )
        .rows()
        .withColumn("ratio", col("price") / col("previous_price"))
        .filter(~col("is_known") & ((col("ratio") <= FALL) | (col("ratio") >= RISE)))
    )


def _with_known_flag(prices: DataFrame, is_known: bool) -> DataFrame:
    return prices.select(*_OBSERVATION_SCHEMA.names, lit(is_known).alias("is_known"))


def _read_price_history(late_coins: DataFrame, lake: Lake) -> DataFrame:
    """Read the prices of `late_coins`, back to at least the last one before `late_from`.

    Partitions beyond a seven-day lookback are read only for coins with no such price within it.
    """
    table = _seen_prices_table(lake)
    min_partition = format_day_partition(
        late_coins.agg(date_sub(F.min(utc_date("late_from")), 7)).first()[0]
    )
    recent_prices = table.read(
        [name for name in table.folders() if name >= min_partition]
    ).join(late_coins, "id")
    with_baseline = (
        recent_prices.filter(col("observed_at") < col("late_from"))
        .select("id")
        .distinct()
    )
    missing_baseline = late_coins.join(with_baseline, "id", "left_anti")
    if missing_baseline.isEmpty():
        return recent_prices
    older_prices = table.read(
        [name for name in table.folders() if name < min_partition]
    )
    return recent_prices.unionByName(older_prices.join(missing_baseline, "id"))


def _recompute_alerts(late_coins: DataFrame, lake: Lake) -> None:
    """Recompute each coin's alerts from its `late_from` timestamp onwards.

    A late price can raise new alerts and invalidate the one that compared its two neighbours.
    """
    alerts_table = price_alerts(lake)
    key_cols = ["id", "observed_at"]
    is_unaffected = col("observed_at") < col("late_from")
    history = _read_price_history(late_coins, lake)
    baseline = max_per_group(
        history.filter(is_unaffected), ["id"], ["observed_at", "price"]
    )
    prices = _with_known_flag(baseline, True).unionByName(
        _with_known_flag(history.filter(~is_unaffected), False)
    )
    with cached(_detect_price_jumps(prices).select(*_ALERT_SCHEMA.names)) as recomputed:
        existing = alerts_table.read().join(late_coins, "id").filter(~is_unaffected)
        alerts_table.withdraw(anti_join(existing, recomputed).select(key_cols))
        alerts_table.insert_new(recomputed, key_cols)


def _store(batch: DataFrame, batch_id: int, lake: Lake) -> None:
    state_store = _last_prices_state(lake)
    last_prices = state_store.taken_over(batch_id)
    with cached(get_price_observations(batch)) as incoming:
        _seen_prices_table(lake).insert_new(incoming, _OBSERVATION_SCHEMA.names)
        earliest_times = incoming.groupBy("id").agg(
            F.min("observed_at").alias("late_from")
        )
        out_of_order = earliest_times.join(last_prices, "id").filter(
            col("late_from") <= col("observed_at")
        )
        late_coins = out_of_order.select("id", "late_from")
        prices = in_order = _with_known_flag(incoming, False).unionByName(
            _with_known_flag(last_prices, True)
        )
        if not late_coins.isEmpty():
            _recompute_alerts(late_coins, lake)
            in_order = anti_join(prices, late_coins.select("id"))
        price_alerts(lake).insert_new(
            _detect_price_jumps(in_order), ["id", "observed_at"]
        )
        state_store.hand_on(
            max_per_group(prices, ["id"], ["observed_at", "price"]), batch_id
        )


def start_price_alerts(
    bronze: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append one alert per price jump. The final result does not depend on arrival order.

    In-order prices are compared only with the coin's previous price. For a late price, the batch
    also reads that coin's stored prices from that point on and corrects its alerts.
    """
    return start_stream_writer(
        bronze.select(*_REQUIRED_COLUMNS), _store, lake, "price_alerts", interval
    )


def _write_to_inbox(quotes: DataFrame, inbox_path: str) -> None:
    """Add a partition to the inbox. Unlike append, dynamic overwrite moves it in as a whole."""
    writer = quotes.withColumn("delivery", lit(str(uuid.uuid4()))).write.partitionBy(
        "delivery"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        inbox_path
    )


def replay_history(bronze: DataFrame, lake: Lake, num_chunks: int = 2) -> None:
    """Backfill alerts from stored history, whose files may be in any order.

    Unprocessed prices of any age are copied to the stream's inbox in chunks of whole days,
    oldest first. The stream processes each chunk before the next one is written.
    """
    quotes, inbox_path = bronze.select(*_REQUIRED_COLUMNS), f"{lake.root}/alerts/inbox"

    def process_inbox() -> None:
        inbox_stream = stream_parquet(
            lake.spark, inbox_path, quotes.schema, batch_bytes=None
        )
        start_price_alerts(inbox_stream, lake).awaitTermination()

    # An interrupted replay may have left unprocessed rows in the inbox.
    if _seen_prices_table(lake).exists():
        process_inbox()
        new_prices = anti_join(
            get_price_observations(quotes), _seen_prices_table(lake).read()
        )
        new_quotes = semi_join(get_valid_quotes(quotes), new_prices).withColumnRenamed(
            "price", "current_price"
        )
        quotes = staged(new_quotes.select(*_REQUIRED_COLUMNS), "unseen-quotes")

    days = sorted(row[0] for row in quotes.select(ingestion_day()).distinct().collect())
    chunk_size = max(1, math.ceil(len(days) / num_chunks))
    for chunk in (
        days[offset : offset + chunk_size] for offset in range(0, len(days), chunk_size)
    ):
        start = chunk[0].isoformat()
        end = (chunk[-1] + timedelta(days=1)).isoformat()
        _write_to_inbox(
            quotes.filter((col(SNAPSHOT_COL) >= start) & (col(SNAPSHOT_COL) < end)),
            inbox_path,
        )
        process_inbox()
