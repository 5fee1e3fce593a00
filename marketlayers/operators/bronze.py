"""Bronze layer: the feed's known fields, uncleaned, with an ingestion timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring, translate
from pyspark.sql.types import DataType, StructType

from marketlayers.functions.numbers import convert
from marketlayers.functions.times import (
    TimestampLike,
    date_parts,
    to_timestamp_column,
    iso_text,
)
from marketlayers.operators.ranking import market_cap_order, top_n
from marketlayers.schema import PAYLOAD_SCHEMA, SNAPSHOT_COL, SNAPSHOT_KEY


def select_known_columns(
    df: DataFrame,
    columns: Sequence[str] = tuple(PAYLOAD_SCHEMA.names),
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the `by` columns and any of `columns` that exist, ignoring missing ones."""
    existing_columns = set(df.columns)
    return df.select(*by, *(name for name in columns if name in existing_columns))


def conform_to_schema(
    df: DataFrame, schema: StructType = PAYLOAD_SCHEMA, by: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the `schema` columns, keeping `by`. Missing or invalid values become null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(name: str, target_type: DataType) -> Column | str:
        if name not in source_types:
            return lit(None).cast(target_type).alias(name)
        if source_types[name] == target_type:
            return name
        return convert(col(name), source_types[name], target_type).alias(name)

    return df.select(
        *by, *(conform_column(field.name, field.dataType) for field in schema)
    )


def add_ingestion_timestamp(df: DataFrame, at: TimestampLike = None) -> DataFrame:
    """Add the UTC timestamp identifying the snapshot. Pass a column as `at` for many snapshots."""
    return df.withColumn(SNAPSHOT_COL, iso_text(to_timestamp_column(at)))


def build_bronze(
    raw_df: DataFrame, at: TimestampLike = None, by: Sequence[str] = ()
) -> DataFrame:
    """Build bronze from parsed coins by dropping unknown fields and adding the ingestion time."""
    return select_known_columns(
        add_ingestion_timestamp(raw_df, at), [*PAYLOAD_SCHEMA.names, SNAPSHOT_COL], by
    )


def add_date_partitions(df: DataFrame, at: TimestampLike = None) -> DataFrame:
    """Add UTC `year`, `month` and `day` partition columns and a filename-safe `snapshot_id`."""
    iso_timestamp = iso_text(to_timestamp_column(at))
    snapshot_id = translate(substring(iso_timestamp, 1, 19), "-:", "")
    return df.withColumns({**date_parts(iso_timestamp), "snapshot_id": snapshot_id})


def get_market_page(
    df: DataFrame, per_page: int = 100, page: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Return one page of coins by descending market cap, used to select the coins to track.

    `position` is the rank in the full listing, not within the page.
    """
    if per_page < 1 or page < 1:
        raise ValueError("per_page and page count from 1")
    ranked_df = top_n(df, page * per_page, market_cap_order("symbol", "name", "id"), by)
    return ranked_df.filter(col("position") > (page - 1) * per_page)


def filter_fetched_since(df: DataFrame, start_date: date | None) -> DataFrame:
    """Keep rows fetched on or after `start_date`, or all rows if it is None.

    Timestamps are compared as strings to allow predicate pushdown.
    """
    return (
        df
        if start_date is None
        else df.filter(col(SNAPSHOT_COL) >= start_date.isoformat())
    )


def with_snapshot_key(df: DataFrame) -> DataFrame:
    """Add a null `response_id` column to data that did not come from saved responses."""
    if "response_id" in df.columns:
        return df
    return df.withColumn("response_id", lit(None).cast("long"))


def get_snapshot_keys(df: DataFrame) -> DataFrame:
    """Return the distinct snapshot keys in a layer."""
    return with_snapshot_key(df).select(*SNAPSHOT_KEY).distinct()
