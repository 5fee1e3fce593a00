"""Queries that run each layer's writers and readers on an input directory, using a new lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlayers.functions.times import ingested_at
from marketlayers.operators.gold import build_gold
from marketlayers.operators.silver import build_silver
from marketlayers.schema import BRONZE_SCHEMA, SILVER_SCHEMA, SNAPSHOT_COL
from marketlayers.sources import files
from marketlayers.sources.inputs import BRONZE_QUOTES
from marketlayers.sources.lake import Lake


def _lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark)
    lake.write_bronze(BRONZE_QUOTES.read(spark, data_dir))
    return lake


def _lake_with_gold(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark)
    bronze = BRONZE_QUOTES.read(spark, data_dir)
    lake.write_gold(
        build_gold(build_silver(bronze), by=[SNAPSHOT_COL], snapshots=bronze)
    )
    return lake


def write_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quote history to the date-partitioned bronze table and read it back."""
    return _lake_with_bronze(spark, data_dir).bronze.read().select(*BRONZE_SCHEMA.names)


def read_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table with an inferred schema, including its date partition columns."""
    path = _lake_with_bronze(spark, data_dir).bronze.path
    return files.read_layer(spark, path).drop("response_id")


def read_latest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot in the bronze table."""
    return (
        _lake_with_bronze(spark, data_dir)
        .read_latest_bronze()
        .select(*BRONZE_SCHEMA.names)
    )


def write_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table and read it back, using the fetch time as the processing time."""
    lake = Lake(spark)
    lake.write_silver(build_silver(BRONZE_QUOTES.read(spark, data_dir), ingested_at()))
    return lake.silver.read().select(*SILVER_SCHEMA.names)


def write_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold tables and return each top 20 row joined to its snapshot's statistics."""
    lake = _lake_with_gold(spark, data_dir)
    return (
        lake.top20.read()
        .join(lake.market_stats.read(), SNAPSHOT_COL)
        .drop("response_id")
    )


def read_latest_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest top 20 in the gold layer."""
    lake = _lake_with_gold(spark, data_dir)
    latest = lake.read_latest_gold("top20")
    return (lake.top20.read() if latest is None else latest).drop("response_id")
