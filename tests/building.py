"""Builders for small test inputs. All coins, responses and addresses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlayers.schema import BRONZE_SCHEMA, CHANGE_24H, SNAPSHOT_COL
from marketlayers.sources.table import Table

START = datetime(2025, 10, 6, tzinfo=timezone.utc)


def utc_datetime(hours: float = 0, micros: int = 0) -> datetime:
    """Return the UTC datetime at an offset from `START`, the Monday on which the test data begins."""
    return START + timedelta(hours=hours, microseconds=micros)


def format_ingestion_timestamp(at: datetime | float) -> str:
    """Format a datetime, or an offset in hours from `START`, as an ingestion timestamp."""
    return (
        (at if isinstance(at, datetime) else utc_datetime(at))
        .replace(tzinfo=None)
        .isoformat()
    )


def naive_datetime(hours: float, micros: int = 0) -> datetime:
    """Return a timezone-naive `utc_datetime`, matching the timestamps in collected results."""
    return utc_datetime(hours, micros).replace(tzinfo=None)


def day(offset: int) -> date:
    return utc_datetime(24 * offset).date()


def coin(
    coin_id: str | None, price: object = 1.0, cap: object = 100, **fields: object
) -> dict:
    """Build one coin record of a response payload."""
    return {
        "id": coin_id,
        "symbol": coin_id,
        "name": coin_id and coin_id.title(),
        "current_price": price,
        "market_cap": cap,
        "total_volume": 10.0,
        CHANGE_24H: 1.0,
        **fields,
    }


def make_quote(
    at: datetime | float,
    coin_id: str | None,
    price: object = 1.0,
    cap: object = 100,
    **fields,
) -> dict:
    """Build one bronze row."""
    return {
        SNAPSHOT_COL: format_ingestion_timestamp(at),
        "last_updated": format_ingestion_timestamp(at),
        **coin(coin_id, price, cap, **fields),
    }


def make_quote_series(
    coin_id: str, prices: Iterable[float | None], hours: float = 24, **fields
) -> list[dict]:
    """Build a coin's quotes at regular intervals from `START`. A None or zero price leaves a gap."""
    return [
        make_quote(i * hours, coin_id, price, **fields)
        for i, price in enumerate(prices)
        if price
    ]


def make_response(
    response_id: int, hours: float, body: object, status: int | None = 200
) -> dict:
    """Build one stored response. A list body is JSON-encoded; a string is used as is."""
    return {
        "response_id": response_id,
        "fetched_at": utc_datetime(hours),
        "request_url": "https://feed.example.invalid/markets?page=1",
        "status_code": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def make_delivery(delivery_id: int, hours: float, revised_quote: dict) -> dict:
    return {
        "delivery_id": delivery_id,
        "delivered_at": utc_datetime(hours),
        **revised_quote,
    }


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = BRONZE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_parquet(
    path: Path, rows: Iterable[dict], schema: StructType = BRONZE_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def list_parquet_files(directory: str | Path) -> set[Path]:
    """List the Parquet files under a directory recursively. Every write uses new file names."""
    return set(Path(directory).rglob("*.parquet"))


class Stopped(Exception):
    """Raised to simulate an application crash in the middle of a run."""


@contextmanager
def stopping_after(writes: int, mid_swap: bool = False) -> Iterator[None]:
    """Simulate a crash by raising `Stopped` after the given number of table writes in this context.

    With `mid_swap`, a final write that overwrites partitions is left incomplete: the old files
    are deleted and the new ones are not yet in place.
    """
    original_write, written_paths = Table._write, []

    def write_then_crash(
        table: Table, rows: DataFrame, mode: str, *args: object
    ) -> None:
        existing_files = list_parquet_files(table.path)
        original_write(table, rows, mode, *args)
        written_paths.append(table.path)
        if len(written_paths) == writes:
            if mid_swap and mode == "overwrite":
                for file in list_parquet_files(table.path) - existing_files:
                    file.unlink()
            raise Stopped(table.path)

    with mock.patch.object(Table, "_write", write_then_crash):
        yield
