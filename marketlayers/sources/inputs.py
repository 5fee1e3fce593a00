"""Input tables from the collector. Each is a file or directory at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlayers import schema
from marketlayers.schema import LONG, STRING, build_schema

# Prevents a stream from processing a large initial backlog in a single micro-batch.
BYTES_PER_BATCH = 64 * 1024**3


def stream_parquet(
    spark: SparkSession,
    path: str,
    read_schema: StructType,
    batch_bytes: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from `path`."""
    reader = spark.readStream.schema(read_schema)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The streaming file source rejects a single file path, but accepts a glob that matches it.
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}" if name.endswith(".parquet") else path)


@dataclass(frozen=True)
class InputTable:
    name: str
    columns: StructType

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its inferred schema, so that missing columns can be detected."""
        return spark.read.parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_parquet(spark, self.path(data_dir), self.columns)


# All raw fetched quotes, each with the object id of its source file.
BRONZE_QUOTES = InputTable(
    "bronze_quotes", build_schema(schema.BRONZE_SCHEMA, object_id=LONG)
)
# Additional snapshots whose numeric columns were stored as strings.
TEXT_QUOTES = InputTable(
    "text_quotes", build_schema(**dict.fromkeys(schema.BRONZE_SCHEMA.names, STRING))
)
# Late-arriving quotes, delivered after their snapshot.
LATE_QUOTES = InputTable("late_quotes", schema.DELIVERY_SCHEMA)
# Saved feed responses not yet ingested into bronze.
MARKET_RESPONSES = InputTable("market_responses", schema.RESPONSE_SCHEMA)
# Listing of the object store that the collector uploads to.
LAKE_OBJECTS = InputTable("lake_objects", schema.STORED_OBJECT_SCHEMA)
# Price lookup requests by ticker.
PRICE_LOOKUPS = InputTable("price_lookups", schema.PRICE_LOOKUP_SCHEMA)
