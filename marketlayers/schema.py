"""Column names and schemas of the layers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()

CHANGE_24H = "price_change_percentage_24h"
CHANGE_7D = "price_change_percentage_7d_in_currency"

# UTC ISO timestamp string shared by all rows of a fetch. It sorts chronologically as a string.
SNAPSHOT_COL = "ingestion_timestamp"

# Two responses can share a fetch timestamp, so stored layers also key snapshots by response_id.
# Bronze loaded from other sources has a null response_id.
SNAPSHOT_KEY = (SNAPSHOT_COL, "response_id")


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns that a step requires."""


def require_columns(df: DataFrame, required: Iterable[str], step: str) -> None:
    """Fail fast with `MissingColumnsError` if `df` lacks any of the `required` columns."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{step} needs the missing columns: {', '.join(missing)}"
        )


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Combine `bases` and `columns`. A repeated name keeps its position and takes the last type."""
    types = {field.name: field.dataType for base in bases for field in base} | columns
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


# The fields retained from each coin record in the feed.
PAYLOAD_SCHEMA = build_schema(
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    market_cap=LONG,
    total_volume=DOUBLE,
    price_change_percentage_24h=DOUBLE,
    price_change_percentage_7d_in_currency=DOUBLE,
    circulating_supply=DOUBLE,
    last_updated=STRING,
    image=STRING,
)

# The feed sends numbers as integers, decimals or quoted strings. A typed JSON schema would
# silently null some of these, so payloads are parsed as strings and cast afterwards.
PAYLOAD_STRING_SCHEMA = build_schema(**dict.fromkeys(PAYLOAD_SCHEMA.names, STRING))

_SNAPSHOT_KEY_SCHEMA = build_schema(ingestion_timestamp=STRING, response_id=LONG)

BRONZE_SCHEMA = build_schema(PAYLOAD_SCHEMA, ingestion_timestamp=STRING)

SILVER_SCHEMA = build_schema(
    BRONZE_SCHEMA, total_volume=LONG, last_updated=TIMESTAMP, silver_processed_at=STRING
)

SUMMARY_SCHEMA = build_schema(
    name=STRING,
    symbol=STRING,
    current_price=DOUBLE,
    market_cap=LONG,
    total_volume=LONG,
    price_change_percentage_24h=DOUBLE,
)

TOP20_SCHEMA = build_schema(
    _SNAPSHOT_KEY_SCHEMA, build_schema(position=INT), SUMMARY_SCHEMA
)

STATISTICS_SCHEMA = build_schema(
    total_coins=LONG,
    total_market_cap=LONG,
    avg_24h_change=DOUBLE,
    highest_price=DOUBLE,
    lowest_price=DOUBLE,
)

MARKET_STATS_SCHEMA = build_schema(_SNAPSHOT_KEY_SCHEMA, STATISTICS_SCHEMA)

RESPONSE_SCHEMA = build_schema(
    response_id=LONG,
    fetched_at=TIMESTAMP,
    request_url=STRING,
    status_code=INT,
    body=STRING,
)

DELIVERY_SCHEMA = build_schema(
    build_schema(delivery_id=LONG, delivered_at=TIMESTAMP), BRONZE_SCHEMA
)

STORED_OBJECT_SCHEMA = build_schema(
    object_id=LONG, object_key=STRING, last_modified=TIMESTAMP, size_bytes=LONG
)

PRICE_LOOKUP_SCHEMA = build_schema(lookup_id=LONG, symbol=STRING, asked_at=TIMESTAMP)
