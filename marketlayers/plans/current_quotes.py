"""Maintain a table of the latest quote per coin, for consumers that do not need the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, struct, when

from marketlayers.operators.ranking import max_per_group
from marketlayers.operators.series import get_valid_quotes
from marketlayers.runtime import cached
from marketlayers.schema import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from marketlayers.sources.lake import Lake
from marketlayers.sources.table import Table, by_coin

_CURRENT_QUOTE_SCHEMA = build_schema(
    id=STRING,
    quoted_at=TIMESTAMP,
    current_price=DOUBLE,
    market_cap=LONG,
    outcome=STRING,
)

# A coin's current quote is the greatest by these columns, compared in order.
_PRECEDENCE = ("quoted_at", "current_price", "market_cap")


def current_quotes_table(lake: Lake) -> Table:
    """Return the table with one row per coin. `outcome` marks it as kept, updated or inserted."""
    return lake.table(
        "current_quotes", _CURRENT_QUOTE_SCHEMA, by_coin, ["id"], durable=True
    )


def _get_latest_per_coin(bronze: DataFrame) -> DataFrame:
    quotes = get_valid_quotes(bronze).withColumnsRenamed(
        {"observed_at": "quoted_at", "price": "current_price"}
    )
    return max_per_group(quotes, ["id"], _PRECEDENCE)


def bootstrap_current_quotes(bronze: DataFrame, lake: Lake) -> None:
    """Backfill the table from history, preserving any newer quotes already stored."""
    _merge_quotes(bronze, lake, new_coin="kept", newer_quote="kept")


def upsert_quotes(bronze: DataFrame, lake: Lake) -> None:
    """Upsert new bronze rows, in any order. An older quote never overwrites a newer one."""
    _merge_quotes(bronze, lake, new_coin="inserted", newer_quote="updated")


def _merge_quotes(
    bronze: DataFrame, lake: Lake, new_coin: str, newer_quote: str
) -> None:
    table = current_quotes_table(lake)
    quote = struct(*_PRECEDENCE)
    stored = col("stored")
    incoming = col("incoming")
    previous_outcome = col("outcome")
    outcome = (
        when(stored.isNull(), new_coin)
        .when((incoming > stored) & (previous_outcome == "kept"), newer_quote)
        .otherwise(previous_outcome)
    )
    with cached(_get_latest_per_coin(bronze)) as latest_quotes:
        merged = (
            table.read_around(latest_quotes)
            .select("id", quote.alias("stored"), "outcome")
            .join(latest_quotes.select("id", quote.alias("incoming")), "id", "full")
            .select(
                "id",
                greatest(stored, incoming).alias("quote"),
                outcome.alias("outcome"),
            )
        )
        write = table.overwrite_folders if table.exists() else table.append
        write(merged.select("id", "quote.*", "outcome"))
