"""Data lake layers under a single root, which can be any URI that Spark can write to."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from marketlayers import schema
from marketlayers.operators.bronze import get_snapshot_keys
from marketlayers.operators.gold import GoldTables
from marketlayers.runtime import scratch_path
from marketlayers.schema import LONG, SNAPSHOT_COL, SNAPSHOT_KEY, STRING, build_schema
from marketlayers.sources.durable import AtomicTable
from marketlayers.sources.revised import MergeOnReadTable
from marketlayers.sources.table import (
    PartitionSpec,
    Table,
    by_ingestion_day,
    by_ingestion_month,
    partition_by_month,
)

log = logging.getLogger(__name__)


class NoBronzeError(LookupError):
    """Raised when there is no bronze snapshot to process."""


class Lake:
    """The bronze, silver and gold tables, partitioned by UTC fetch date.

    A day's snapshots share files, sorted by snapshot. Partitioning by snapshot would create
    thousands of small files per day.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the lake at `root`, or a new lake in shared scratch space if `root` is None."""
        self.spark = spark
        self.root = (
            scratch_path(spark, "lake") if root is None else str(root).rstrip("/")
        )
        self.bronze = self.table(
            "bronze", build_schema(schema.BRONZE_SCHEMA, response_id=LONG), durable=True
        )
        self.silver = MergeOnReadTable(
            spark,
            f"{self.root}/silver",
            build_schema(schema.SILVER_SCHEMA, response_id=LONG, delivery_id=LONG),
        )
        self.top20 = self.table("gold/top20", schema.TOP20_SCHEMA)
        self.market_stats = self.table("gold/market_stats", schema.MARKET_STATS_SCHEMA)
        self.deliveries = self.table(
            "late_deliveries", schema.DELIVERY_SCHEMA, by_ingestion_month
        )
        self.restated = self.table(
            "gold/restated_deliveries",
            build_schema(ingestion_timestamp=STRING, delivery_id=LONG),
            by_ingestion_month,
        )
        self.failed_responses = self.table(
            "quarantine/responses",
            build_schema(schema.RESPONSE_SCHEMA, reason=STRING),
            partition_by_month("fetched_at"),
            ["fetched_at"],
        )

    def table(
        self,
        name: str,
        table_schema: StructType,
        partition_spec: PartitionSpec = by_ingestion_day,
        sort_by: Sequence[str] = (SNAPSHOT_COL,),
        durable: bool = False,
    ) -> Table:
        table_cls = AtomicTable if durable else Table
        return table_cls(
            self.spark, f"{self.root}/{name}", table_schema, partition_spec, sort_by
        )

    def write_bronze(self, bronze: DataFrame) -> str:
        """Write complete snapshots, replacing any existing versions, and return the table path."""
        self.bronze.replace(get_snapshot_keys(bronze), bronze)
        return self.bronze.path

    def write_silver(
        self,
        silver: DataFrame,
        snapshots: DataFrame | None = None,
        shuffle: bool = True,
    ) -> str:
        """Write complete cleaned snapshots and return the table path.

        Pass `snapshots` if cleaning may have removed every row of a snapshot.
        """
        keys = get_snapshot_keys(silver if snapshots is None else snapshots)
        self.silver.replace(keys, silver, shuffle)
        return self.silver.path

    def write_gold(self, gold: GoldTables, snapshots: DataFrame | None = None) -> str:
        """Write both gold tables and return the gold layer path.

        The statistics are written last and have a row per snapshot, so they act as a commit marker.
        Pass `snapshots` to avoid deriving the keys from the statistics.
        """
        keys = get_snapshot_keys(gold.stats if snapshots is None else snapshots)
        self.top20.replace(keys, gold.top)
        self.market_stats.replace(keys, gold.stats)
        return f"{self.root}/gold"

    def read_latest_bronze(self) -> DataFrame:
        """Read the latest bronze snapshot by fetch time, regardless of when it was written."""
        latest = _read_latest_snapshot(self.bronze, index=self.bronze)
        if latest is None:
            raise NoBronzeError(
                f"{self.bronze.path} holds no snapshot; ingest responses first"
            )
        return latest

    def read_latest_gold(self, table_name: str = "top20") -> DataFrame | None:
        """Read a gold table's latest committed snapshot, or return None if there is no gold.

        If all of that snapshot's rows were filtered out, its top table is empty; there is no
        fallback to an older snapshot.
        """
        tables = {"top20": self.top20, "market_stats": self.market_stats}
        if table_name not in tables:
            raise ValueError(
                f"the gold tables are {' and '.join(tables)}, not {table_name!r}"
            )
        latest = _read_latest_snapshot(tables[table_name], index=self.market_stats)
        if latest is None:
            log.warning(
                "%s holds no gold yet; ingest and transform a snapshot first", self.root
            )
        return latest


def _read_latest_snapshot(table: Table, index: Table) -> DataFrame | None:
    """Read the rows of `table` for the latest snapshot in `index`, scanning only its partition."""
    for partition in reversed(index.folders()):
        keys = index.read([partition]).select(*SNAPSHOT_KEY)
        latest_key = keys.orderBy(*map(desc, SNAPSHOT_KEY)).first()
        if latest_key is not None:
            return table.read([partition]).filter(
                (col(SNAPSHOT_COL) == latest_key[SNAPSHOT_COL])
                & col("response_id").eqNullSafe(latest_key.response_id)
            )
    return None
