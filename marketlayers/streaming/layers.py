"""Streaming jobs that maintain the bronze, silver and live top 20 tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnull,
    struct,
    timestamp_micros,
    unix_micros,
    upper,
)
from pyspark.sql.streaming import StreamingQuery

from marketlayers.functions.times import DAY
from marketlayers.operators.gold import TOP_SIZE
from marketlayers.operators.ranking import market_cap_order, top_n
from marketlayers.operators.responses import deduplicate_responses, extract_quotes
from marketlayers.operators.series import get_valid_quotes
from marketlayers.operators.silver import build_silver
from marketlayers.plans.ingest import decoded, store_validated_responses
from marketlayers.runtime import cached
from marketlayers.schema import DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from marketlayers.sources.lake import Lake
from marketlayers.sources.table import Table, in_one_folder
from marketlayers.streaming.carried import BatchStateStore
from marketlayers.streaming.runner import start_stream_writer

_QUOTE_SCHEMA = build_schema(
    id=STRING, symbol=STRING, current_price=DOUBLE, market_cap=LONG, quoted_at=TIMESTAMP
)
_LEADERBOARD_SCHEMA = build_schema(build_schema(position=INT), _QUOTE_SCHEMA)


def _store_responses(batch: DataFrame, _batch_id: int, lake: Lake) -> None:
    # Batches are bounded, so cache them. Staging each would grow the shared directory indefinitely.
    with cached(deduplicate_responses(batch, decoded)) as validated:
        store_validated_responses(validated, lake)
        lake.silver.insert_new(build_silver(extract_quotes(validated)), ["response_id"])


def start_ingest(
    responses: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated valid responses to bronze and silver, and quarantine failed ones.

    A duplicate has the same fetch time as the original, so it is detected in that day's partition
    no matter how late it arrives. The same check makes batch retries idempotent.
    """
    return start_stream_writer(responses, _store_responses, lake, "ingest", interval)


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each coin's latest quote. Ties go to highest price, highest cap, smallest symbol."""
    # The minimum of this struct selects that quote; `~cap` reverses the order without overflow.
    sort_key = struct(
        (-unix_micros("quoted_at")).alias("time"),
        (-col("current_price")).alias("price"),
        bitwise_not("market_cap").alias("cap"),
        isnull("symbol").alias("unnamed"),
        "symbol",
    )
    return (
        quotes.groupBy("id")
        .agg(F.min(sort_key).alias("first"))
        .select(
            "id",
            "first.symbol",
            (-col("first.price")).alias("current_price"),
            bitwise_not("first.cap").alias("market_cap"),
            timestamp_micros(-col("first.time")).alias("quoted_at"),
        )
    )


def _publish_leaderboard(batch: DataFrame, batch_id: int, lake: Lake) -> None:
    state_store = BatchStateStore(lake, "gold/live/recent_quotes", _QUOTE_SCHEMA)
    quoted_at_micros = unix_micros("quoted_at")
    with cached(
        _get_latest_quotes(batch.unionByName(state_store.taken_over(batch_id)))
    ) as quotes:
        cutoff_micros = quotes.agg(F.max(quoted_at_micros) - DAY).first()[0]
        recent_quotes = state_store.hand_on(
            quotes.filter(quoted_at_micros >= cutoff_micros), batch_id
        )
    top_coins = top_n(recent_quotes, TOP_SIZE, market_cap_order("id"))
    live_leaderboard_table(lake).overwrite_folders(
        top_coins.withColumn("current_price", F.round("current_price", 2))
    )


def start_live_board(
    bronze: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """After every batch, publish the top 20 by market cap of coins quoted in the last 24 hours.

    All of those coins are kept in state, so another can move up when a top 20 coin's cap falls.
    Older quotes can never qualify again, since the latest quote time never decreases.
    """
    quotes = get_valid_quotes(bronze).select(
        "id", upper("symbol"), "price", "market_cap", "observed_at"
    )
    return start_stream_writer(
        quotes.toDF(*_QUOTE_SCHEMA.names),
        _publish_leaderboard,
        lake,
        "live_top20",
        interval,
    )


def live_leaderboard_table(lake: Lake) -> Table:
    return lake.table(
        "gold/live/top20", _LEADERBOARD_SCHEMA, in_one_folder, ["position"]
    )
