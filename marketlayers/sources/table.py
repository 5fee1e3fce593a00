"""Partitioned Parquet tables with idempotent writes.

A table is plain Parquet in Hive-style `name=value` partitions, which any reader can scan. New keys
are appended. Updating a key rewrites its partition using Spark's dynamic partition overwrite.
Overwrites are rejected for tables created by another tool. Only one writer at a time is
supported.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from posixpath import dirname

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, concat, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from marketlayers.functions.times import date_parts, utc_date
from marketlayers.operators.bronze import conform_to_schema, filter_fetched_since
from marketlayers.operators.keys import MAX_BROADCAST_KEYS, semi_join, anti_join
from marketlayers.runtime import cached, estimate_size_bytes, settings
from marketlayers.schema import SNAPSHOT_COL

# A partition spec maps each partition column name to the expression that derives it.
PartitionSpec = Callable[[], dict[str, Column]]

COIN_BUCKETS = 16

# Empty marker file at the root of every table created by this library. Scans ignore it.
OWNER_MARKER = "_MARKETLAYERS"

_MEGABYTE = 1024**2
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class ForeignTableError(RuntimeError):
    """Raised when a write would overwrite partitions of a table not created by this library."""


def by_ingestion_day() -> dict[str, Column]:
    return date_parts(SNAPSHOT_COL)


def partition_by_day(timestamp_col: str) -> PartitionSpec:
    return lambda: date_parts(utc_date(timestamp_col).cast("string"))


def by_ingestion_month() -> dict[str, Column]:
    return _without_day(by_ingestion_day())


def partition_by_month(timestamp_col: str) -> PartitionSpec:
    """Partition by month, for side tables where daily partitions would create many small files."""
    return lambda: _without_day(partition_by_day(timestamp_col)())


def _without_day(partition_cols: dict[str, Column]) -> dict[str, Column]:
    return {name: expr for name, expr in partition_cols.items() if name != "day"}


def by_coin() -> dict[str, Column]:
    return {"bucket": pmod(xxhash64("id"), lit(COIN_BUCKETS)).cast("string")}


def in_one_folder() -> dict[str, Column]:
    """Use a single partition for full-refresh tables. It is swapped in once fully written."""
    return {"version": lit("current")}


def _write_settings(df: DataFrame) -> dict[str, str]:
    """Return settings that enable AQE, required for rebalancing, and parallelize small writes.

    Large writes keep the session's advisory partition size. At that size, a small write would
    write all of its partitions in one task, or leave a single large partition unsplit.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    }
    task_bytes = estimate_size_bytes(df) // (
        2 * df.sparkSession.sparkContext.defaultParallelism
    )
    if task_bytes < 64 * _MEGABYTE:
        task_bytes = max(task_bytes, 4 * _MEGABYTE)
        conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(task_bytes)
    return conf


def limit_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap partition discovery parallelism. By default Spark starts one task per directory."""
    return settings(
        spark, {_LISTING_TASKS_SETTING: str(spark.sparkContext.defaultParallelism)}
    )


def format_day_partition(day: date) -> str:
    return f"{day:year=%Y/month=%m/day=%d}"


def parse_day_partition(partition: str) -> date:
    return date(*(int(segment.partition("=")[2]) for segment in partition.split("/")))


def _is_well_compacted(num_files: int, num_partitions: int, size_bytes: int) -> bool:
    """Return whether the files are large and few enough to be rewritten without compaction."""
    return (
        size_bytes >= num_files * _MEGABYTE
        and num_files <= 4 * num_partitions + size_bytes / (25 * _MEGABYTE)
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table at `path`, partitioned by `layout`, with each file sorted by `sort_by`."""

    spark: SparkSession
    path: str
    schema: StructType
    layout: PartitionSpec = by_ingestion_day
    sort_by: Sequence[str] = (SNAPSHOT_COL,)

    @cached_property
    def levels(self) -> dict[str, Column]:
        return self.layout()

    def plain(self, path: str | None = None) -> Table:
        """Return a base `Table` with the same definition, at this location or at `path`."""
        return Table(
            self.spark, path or self.path, self.schema, self.layout, self.sort_by
        )

    def exists(self) -> bool:
        return len(self._folder_statuses()) > 0

    def folders(self) -> list[str]:
        """Return the sorted paths of the existing partitions, relative to the table root."""
        return self._relative(
            status.getPath().toString() for status in self._folder_statuses()
        )

    def folder_name(self) -> Column:
        """Return an expression for each row's relative partition path."""
        segments = (concat(lit(f"{name}="), expr) for name, expr in self.levels.items())
        return concat_ws("/", *segments)

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition paths of the rows in `df`."""
        return sorted(
            row[0] for row in df.select(self.folder_name()).distinct().collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions. A missing table reads as empty."""
        paths = self._paths(partitions)
        if not paths:
            return self._empty()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with limit_listing_tasks(self.spark):
            return reader.parquet(*paths).select(*self.schema.names)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows in `df` belong to."""
        return self.read(self.folders_of(df)) if self.exists() else self._empty()

    def read_since(self, start_date: date | None) -> DataFrame:
        """Read rows fetched on or after `start_date` (all if None), pruning earlier partitions."""
        min_partition = "" if start_date is None else format_day_partition(start_date)
        partitions = [
            name for name in self.folders() if name >= min_partition[: len(name)]
        ]
        return filter_fetched_since(self.read(partitions), start_date)

    def append(self, df: DataFrame, shuffle: bool = True) -> None:
        """Append `df`. Disable `shuffle` only if each task writes to few table partitions."""
        self._write(df, "append", shuffle)

    def overwrite_folders(self, df: DataFrame, shuffle: bool = True) -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged."""
        self._write(df, "overwrite", shuffle)

    def rebuild(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Overwrite the table, or `partitions`, with `df`. Partitions with no rows are emptied."""
        partitions = self.folders() if partitions is None else partitions
        # A single-partition table needs no shuffle to cluster its rows by partition.
        self._swap(df, partitions, shuffle=self.layout is not in_one_folder)

    def insert_new(self, df: DataFrame, key_cols: Sequence[str]) -> list[str]:
        """Append the rows whose key does not exist yet, and return all partitions of `df`.

        Existing keys are first semi-joined to the keys in `df`. For a small batch, this means
        that a large table is scanned but not shuffled.
        """
        if not self.exists():
            self.append(df)
            return self.folders()
        with cached(df):
            partitions = self.folders_of(df)
            existing_keys = semi_join(
                self.read(partitions).select(*key_cols), df.select(*key_cols).distinct()
            )
            self.append(anti_join(df, existing_keys.distinct()))
        return partitions

    def replace(self, keys: DataFrame, df: DataFrame, shuffle: bool = True) -> None:
        """Replace the rows matching `keys` with `df`. Keys with no rows in `df` are deleted.

        Every row in `df` must match one of the keys. If none of the keys exist yet, this is an
        `append` and no file is rewritten.
        """
        if self.exists():
            with cached(keys.distinct()) as distinct_keys:
                if self._rewrite(distinct_keys, conform_to_schema(df, self.schema)):
                    return
        self.append(df, shuffle)

    def withdraw(self, keys: DataFrame) -> None:
        """Delete the rows matching `keys`."""
        self.replace(keys, self._empty())

    def _rewrite(self, keys: DataFrame, df: DataFrame) -> bool:
        """Replace the rows matching `keys` with `df`. Return False without writing if none match.

        Unchanged rows are already clustered by partition. If the keys can be broadcast and the
        files need no compaction, those rows are copied to new files and only `df` is shuffled.
        """
        partition_key_counts = dict(keys.groupBy(self.folder_name()).count().collect())
        can_broadcast = sum(partition_key_counts.values()) <= MAX_BROADCAST_KEYS
        existing = self.read(partition_key_counts)
        join_keys = broadcast(keys) if can_broadcast else keys
        if semi_join(existing, join_keys).isEmpty():
            return False

        unchanged = anti_join(existing, join_keys)
        num_files = len(existing.inputFiles())
        if can_broadcast and _is_well_compacted(
            num_files, len(partition_key_counts), estimate_size_bytes(existing)
        ):
            rebalanced = self._filed(df, shuffle=True).select(*self.schema.names)
            self._swap(
                unchanged.unionByName(rebalanced), partition_key_counts, shuffle=False
            )
        else:
            self._swap(unchanged.unionByName(df), partition_key_counts, shuffle=True)
        return True

    def _swap(self, df: DataFrame, partitions: Collection[str], shuffle: bool) -> None:
        """Overwrite the partitions present in `df`, and empty any others in `partitions`."""
        old_files = set(self.read(partitions).inputFiles())
        self.overwrite_folders(df, shuffle)
        if not old_files:
            return
        # Dynamic overwrite skips partitions that receive no rows, leaving their old files behind.
        current_files = set(self.read(partitions).inputFiles())
        stale_dirs = set(map(dirname, current_files)) - set(
            map(dirname, current_files - old_files)
        )
        for partition in self._relative(stale_dirs):
            self._empty().write.mode("overwrite").parquet(f"{self.path}/{partition}")

    def _paths(self, partitions: Collection[str] | None) -> list[str]:
        if partitions is None:
            return [self.path] if self.exists() else []
        existing = self.folders()
        selected = sorted(set(partitions).intersection(existing))
        if selected and selected == existing:
            return [self.path]
        return [f"{self.path}/{name}" for name in selected]

    def _relative(self, paths: Iterable[str]) -> list[str]:
        depth = len(self.levels)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def _folder_statuses(self) -> Sequence:
        """List partition directories via Hadoop, which works on any storage Spark can read."""
        pattern = "/".join(f"{name}=*" for name in self.levels)
        return self._store.globStatus(self._inside(pattern)) or ()

    def _inside(self, relative_path: str) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path, relative_path)

    @cached_property
    def _store(self) -> JavaObject:
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._inside(OWNER_MARKER).getFileSystem(hadoop_conf)

    def _claim(self, mode: str) -> None:
        """Add the owner marker to a new table, and reject overwrites of an unmarked existing one.

        Collectors use the same partition layout, and a rewrite would drop their extra columns.
        """
        marker_path = self._inside(OWNER_MARKER)
        if self._store.exists(marker_path):
            return
        if not self.exists():
            self._store.createNewFile(marker_path)
        elif mode == "overwrite":
            raise ForeignTableError(
                f"{self.path} was started by another tool, so its files are not replaced; "
                f"use another lake, or hand the table over with an empty file {OWNER_MARKER} in it"
            )

    def _empty(self) -> DataFrame:
        return conform_to_schema(self.spark.range(0).select(), self.schema).limit(0)

    def _filed(self, df: DataFrame, shuffle: bool) -> DataFrame:
        """Conform `df` to the schema, add partition columns and rebalance if `shuffle` is set.

        Rebalancing sends a small partition's rows to one task and splits large partitions.
        """
        output_df = conform_to_schema(df, self.schema).withColumns(self.levels)
        return output_df.hint("rebalance", *self.levels) if shuffle else output_df

    def _write(self, df: DataFrame, mode: str, shuffle: bool) -> None:
        self._claim(mode)
        partition_cols = self.levels
        with settings(df.sparkSession, _write_settings(df)):
            (
                self._filed(df, shuffle)
                .sortWithinPartitions(*partition_cols, *self.sort_by)
                .write.mode(mode)
                .option("partitionOverwriteMode", "dynamic")
                # With a shared attempt id, the job commit would also publish task output left
                # behind by a killed run.
                .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
                .partitionBy(*partition_cols)
                .parquet(self.path)
            )
