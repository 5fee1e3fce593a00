"""Summarise the contents of each layer from its stored files after a run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from marketlayers.functions.numbers import exact_sum
from marketlayers.functions.times import ingested_at, ingestion_day
from marketlayers.schema import SNAPSHOT_COL, SNAPSHOT_KEY, STATISTICS_SCHEMA
from marketlayers.sources.lake import Lake


def union_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Union the layers with a `layer` label, so one aggregation covers them all without joins."""
    labelled = (df.withColumn("layer", lit(name)) for name, df in layers.items())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)


def row_count(layer: str) -> Column:
    """Return an aggregate expression counting one layer's rows in the `union_layers` output."""
    return count_if(col("layer") == layer).alias(f"{layer}_rows")


def summarise_by_snapshot(lake: Lake) -> DataFrame:
    """Return bronze, silver and top 20 row counts and market statistics for each snapshot."""
    tables = {"bronze": lake.bronze, "silver": lake.silver, "top20": lake.top20}
    layers = {
        name: table.read().select(*SNAPSHOT_KEY) for name, table in tables.items()
    }
    return (
        union_layers({**layers, "market_stats": lake.market_stats.read()})
        .groupBy("response_id", ingested_at().alias("fetched_at"))
        .agg(
            *map(row_count, tables),
            *(F.max(name).alias(name) for name in STATISTICS_SCHEMA.names),
        )
    )


def summarise_by_day(lake: Lake) -> DataFrame:
    """Return daily row counts for silver and both gold tables, plus the total top 20 market cap."""
    layers = {
        "silver": lake.silver.read().select(SNAPSHOT_COL),
        "top20": lake.top20.read().select(SNAPSHOT_COL, "market_cap"),
        "market_stats": lake.market_stats.read().select(SNAPSHOT_COL),
    }
    return (
        union_layers(layers)
        .groupBy(ingestion_day().alias("day"))
        .agg(*map(row_count, layers), exact_sum("market_cap").alias("top20_market_cap"))
    )
