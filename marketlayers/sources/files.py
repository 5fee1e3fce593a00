"""Readers for externally written data: JSON payloads, Parquet with schema drift, and gold."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import reduce
from pathlib import PurePosixPath

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    inline,
    lit,
    lpad,
    md5,
    regexp_extract,
    regexp_replace,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, NumericType, StructType

from marketlayers.operators.bronze import conform_to_schema
from marketlayers.operators.responses import HTTP_OK, validate_responses
from marketlayers.operators.skew import get_shuffle_partitions
from marketlayers.runtime import staged
from marketlayers.schema import (
    BRONZE_SCHEMA,
    SNAPSHOT_COL,
    STRING,
    SUMMARY_SCHEMA,
    build_schema,
)
from marketlayers.sources.lake import NoBronzeError
from marketlayers.sources.table import limit_listing_tasks

_PARTITION_DIGITS = {"year": 4, "month": 2, "day": 2}
_RECURSIVE_PARQUET_OPTIONS = {
    "pathGlobFilter": "*.parquet",
    "recursiveFileLookup": True,
}


class IncompatibleColumnsError(ValueError):
    """Raised when a column's types across files cannot be merged without loss."""


def read_payloads(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read saved JSON arrays into one typed row per coin. Invalid payloads yield no rows.

    Each file is one payload unless `separator` delimits several. Delimited files can be large,
    because Spark splits them across tasks.
    """
    text = spark.read.text(path, wholetext=separator is None, lineSep=separator)
    payloads = text.select(
        col("value").alias("body"), lit(HTTP_OK).alias("status_code")
    )
    return conform_to_schema(validate_responses(payloads).select(inline("coins")))


def read_payload_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read payload files as responses for ingest, using modification time as the fetch time."""
    file_path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    return spark.read.text(path, wholetext=True).select(
        xxhash64(file_path, modified_at).alias("response_id"),
        modified_at.alias("fetched_at"),
        file_path.alias("request_url"),
        lit(HTTP_OK).alias("status_code"),
        col("value").alias("body"),
    )


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read any layer with schema merging, with date partition values as zero-padded strings."""
    df = spark.read.parquet(path, mergeSchema=True)
    int_cols = {name for name, dtype in df.dtypes if dtype == "int"}
    return df.withColumns(
        {
            name: lpad(col(name).cast("string"), digits, "0")
            for name, digits in _PARTITION_DIGITS.items()
            if name in int_cols
        }
    )


def _list_parquet_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the non-empty Parquet files under `directory` without reading their contents."""
    with limit_listing_tasks(spark):
        files = spark.read.format("binaryFile").load(
            directory, **_RECURSIVE_PARQUET_OPTIONS
        )
    return files.where(col("length") > 0).select(
        # Spark treats paths as glob patterns, so escape the glob metacharacters.
        regexp_replace("path", r"[\[\]{}*?\\]", r"\\$0").alias("path"),
        col("_metadata.file_path").alias("uri"),
        "modificationTime",
    )


def read_latest_file(spark: SparkSession, directory: str) -> DataFrame:
    """Read the most recently modified file in a directory with one snapshot per file."""
    latest_file = (
        _list_parquet_files(spark, directory)
        .orderBy(desc("modificationTime"), "path")
        .first()
    )
    if latest_file is None:
        raise NoBronzeError(f"{directory} holds no Parquet file")
    return spark.read.parquet(latest_file.path)


def read_last_upload(spark: SparkSession, directory: str) -> DataFrame:
    """Read the latest snapshot in the last modified file, including its rows in other files.

    A file cannot predate its fetch, so files modified more than a day before it are skipped.
    """
    modified_epoch = unix_seconds(col("_metadata.file_modification_time"))
    latest_df = read_latest_file(spark, directory)
    snapshot, uploaded_epoch = latest_df.agg(
        F.max(SNAPSHOT_COL), F.max(modified_epoch)
    ).first()
    if snapshot is None:
        raise NoBronzeError(f"the newest file in {directory} has no rows")
    fetched_at = datetime.fromisoformat(snapshot).replace(tzinfo=timezone.utc)
    cutoff = min(
        fetched_at, datetime.fromtimestamp(uploaded_epoch, timezone.utc)
    ) - timedelta(days=1)
    return read_with_schema_drift(spark, directory, modified_since=cutoff).where(
        col(SNAPSHOT_COL) == snapshot
    )


def read_collected_top(spark: SparkSession, directory: str) -> DataFrame | None:
    """Read the latest top 20 from a collector's gold layer, or return None if there is none.

    Each run adds a file to `year=*/month=*/day=*/top20`, so this reads the latest day's last upload.
    """
    day = regexp_extract("path", r"/(year=\d{4}/month=\d\d/day=\d\d)/top20/[^/]*$", 1)
    top20_files = _list_parquet_files(spark, directory).where(day != "")
    latest_file = top20_files.orderBy(
        day.desc(), desc("modificationTime"), desc("path")
    ).first()
    return (
        None
        if latest_file is None
        else conform_to_schema(spark.read.parquet(latest_file.path), SUMMARY_SCHEMA)
    )


def _open_parquet_file(uri: str) -> pq.ParquetFile:
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return pq.ParquetFile(path, filesystem=filesystem, coerce_int96_timestamp_unit="us")


def _with_footer_schema(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema_signatures = []
        for uri in batch["uri"].to_pylist():
            with _open_parquet_file(uri) as file:
                fields = file.schema_arrow
            schema_signatures.append(
                str(sorted((field.name, str(field.type)) for field in fields))
            )
        yield batch.append_column("shape", pa.array(schema_signatures, pa.string()))


@dataclass(frozen=True)
class _SchemaGroup:
    """Files that share a schema.

    `folders` contain only this schema. `strays` lists the remaining files, read individually.
    """

    columns: StructType
    folders: list[str]
    strays: DataFrame | None

    def scans(
        self, spark: SparkSession, target_schema: StructType
    ) -> Iterator[DataFrame]:
        if self.folders:
            with limit_listing_tasks(spark):
                scan = spark.read.schema(self.columns).parquet(
                    *self.folders, **_RECURSIVE_PARQUET_OPTIONS
                )
            yield conform_to_schema(scan, target_schema)
        if self.strays is not None:
            required_fields = [
                field for field in self.columns if field.name in target_schema.names
            ]
            # Read at least one column to preserve the row count.
            read_schema = StructType(required_fields or self.columns.fields[:1])
            yield conform_to_schema(
                _read_on_executors(self.strays, read_schema), target_schema
            )


def _read_on_executors(listing: DataFrame, read_schema: StructType) -> DataFrame:
    arrow_schema = to_arrow_schema(read_schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            with _open_parquet_file(uri) as file:
                for record_batch in file.iter_batches(
                    columns=arrow_schema.names, use_threads=False
                ):
                    yield record_batch.select(arrow_schema.names).cast(arrow_schema)

    num_partitions = get_shuffle_partitions(listing.sparkSession)
    return (
        listing.select("uri")
        .repartition(num_partitions, "uri")
        .mapInArrow(read_files, read_schema)
    )


def _group_files_by_schema(files: DataFrame, whole_folders: bool) -> list[_SchemaGroup]:
    """Group files by schema, reading the Parquet footers on the executors.

    The driver collects only one row per directory and schema, never one per file.
    """
    footers = files.select("path", "uri").mapInArrow(
        _with_footer_schema, "path string, uri string, shape string"
    )
    directory = regexp_replace("path", "/[^/]*$", "")
    listing = staged(
        footers.withColumns({"shape": md5("shape"), "folder": directory}), "footers"
    )
    groups = sorted(
        listing.groupBy("shape", "folder").agg(F.min("path").alias("example")).collect()
    )
    schemas_per_dir = Counter(group.folder for group in groups)
    parent_dirs = {
        parent for path in schemas_per_dir for parent in PurePosixPath(path).parents
    }

    def build_schema_group(rows: list[Row]) -> _SchemaGroup:
        candidate_dirs = [row.folder for row in rows if whole_folders]
        uniform_dirs = [
            d
            for d in candidate_dirs
            if schemas_per_dir[d] == 1 and PurePosixPath(d) not in parent_dirs
        ]
        remaining_files = listing.where(
            (col("shape") == rows[0].shape) & ~col("folder").isin(uniform_dirs)
        )
        file_schema = files.sparkSession.read.parquet(rows[0].example).schema
        return _SchemaGroup(
            file_schema,
            uniform_dirs,
            remaining_files if len(uniform_dirs) < len(rows) else None,
        )

    return [
        build_schema_group(list(rows))
        for _, rows in itertools.groupby(groups, lambda group: group.shape)
    ]


def _merge_schemas(schemas: Sequence[StructType]) -> StructType:
    """Merge `schemas`, widening conflicting numeric types to string to preserve precision."""
    merged_types: dict[str, DataType] = {}
    for field in itertools.chain(*schemas):
        field_types = {field.dataType, merged_types.get(field.name, field.dataType)}
        if len(field_types) > 1 and not all(
            isinstance(dtype, NumericType) for dtype in field_types - {STRING}
        ):
            type_names = " and ".join(
                sorted(dtype.simpleString() for dtype in field_types)
            )
            raise IncompatibleColumnsError(
                f"the column {field.name} is stored as {type_names}"
            )
        merged_types[field.name] = STRING if len(field_types) > 1 else field.dataType
    return build_schema(**merged_types)


def read_with_schema_drift(
    spark: SparkSession,
    path: str,
    schema: StructType | None = BRONZE_SCHEMA,
    modified_since: datetime | None = None,
) -> DataFrame:
    """Read Parquet files with differing columns and types into one DataFrame with `schema`.

    If `schema` is None, all columns and values in the files are preserved.

    Spark cannot scan a column that is a long in one file and a double or string in another.
    Directories are therefore scanned per schema, executors read the files in mixed-schema
    directories individually, and the results are cast and unioned.
    """
    files = _list_parquet_files(spark, path)
    if modified_since is not None:
        files = files.where(col("modificationTime") >= modified_since)
    # A file path or glob pattern may match only some of a directory's files.
    is_partial = modified_since is not None or re.search(
        r"[*?\[{]|\.parquet$", str(path)
    )
    schema_groups = _group_files_by_schema(files, whole_folders=not is_partial)
    schema = schema or _merge_schemas(
        [group.columns for group in schema_groups] or [BRONZE_SCHEMA]
    )
    scans = [scan for group in schema_groups for scan in group.scans(spark, schema)]
    return (
        reduce(DataFrame.unionByName, scans)
        if scans
        else spark.createDataFrame([], schema)
    )
