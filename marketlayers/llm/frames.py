"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    struct,
    translate,
    xxhash64,
)

from marketlayers.llm.words import CHUNK_BYTES, iter_chunks
from marketlayers.runtime import estimate_size_bytes, settings, staged

# Maximum row count for broadcasting a lookup table. Rows must be fixed-width.
BROADCAST_ROWS_SETTING = "spark.marketlayers.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if the next step then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_BUFFER_SETTINGS = {
    # An executor and its Python worker hold several copies of each batch of texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Vectored reads gain little on a single large column, and each thread keeps its own buffer.
    "parquet.hadoop.vectored.io.enabled": "false",
}

_MEGABYTE = 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def limit_buffers(spark: SparkSession) -> None:
    """Limit executor off-heap buffers, without overriding values already set on the session.

    The settings are not restored, because results are evaluated after the functions here return.
    """
    for name, value in _BUFFER_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `limit_buffers` and read the `documents` table.

    A single medium-sized file is repartitioned so that all cores are used.
    """
    limit_buffers(spark)
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    if (
        4 * _MEGABYTE < estimate_size_bytes(docs) < 128 * _MEGABYTE
        and len(docs.inputFiles()) == 1
    ):
        return docs.repartition(cores, "doc_id")
    return docs


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so other columns cannot collide with temporary ones."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_hash() -> Column:
    """Hash `text` to distinguish rows that have the same id but different text."""
    return xxhash64(text_or_empty())


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize_and_clean_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared directory and release its shuffle files immediately."""
    with settings(df.sparkSession, _WRITE_SETTINGS):
        return staged(df, label)


class _PickleByValue:
    """Wrapper that unpickles as `value`. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size without requiring this package on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def broadcast_if_small(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to `df` if the row count is within the limit. Rows should be narrow.

    If `df` is aggregated from `source_df`, pass that to count it instead. The counted DataFrame
    should be materialized. Above the limit, the join is left to a shuffle.
    """
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    row_count = (df if source_df is None else source_df).count()
    return broadcast(df) if row_count <= max_rows else df


def left_join_as_struct(
    df: DataFrame, lookup_df: DataFrame, name: str, **keys: Column
) -> DataFrame:
    """Left join `lookup_df` to `df` as the struct column `name`, which is null if unmatched.

    `keys` maps join key columns of `lookup_df` to expressions on `df`. The join is null-safe.
    """
    aliases = {key: unique_column_name(df, f"{name}_{key}") for key in keys}
    right_df = lookup_df.select(
        struct("*").alias(name), *(col(key).alias(aliases[key]) for key in keys)
    )
    join_conditions = [
        value.eqNullSafe(col(aliases[key])) for key, value in keys.items()
    ]
    return df.join(right_df, join_conditions, "left").drop(*aliases.values())


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `text` in chunks with an Arrow UDF, returning a `return_type` column."""

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in iter_chunks(texts, chunk_bytes)]
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return arrow_udf(map_batch, return_type).asNondeterministic()(text_or_empty())


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield a task's rows in chunks of bounded size, each with its texts as bytes."""
    for batch in batches:
        for row_slice, texts in iter_chunks(batch["text"], chunk_bytes):
            yield batch[row_slice], texts
    # Python workers are reused, so release Arrow's pooled memory for the next task.
    pa.default_memory_pool().release_unused()


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct full texts, with `label_cols` as the array column `labels`.

    Rows are sampled by a hash of the id, before any text is read. Label rows containing a null are
    ignored. Conflicting labels for the same id or text resolve to the maximum label array.
    """
    label_array = array(*(col(name).cast("int") for name in label_cols))
    label_arrays_df = labels.select("doc_id", label_array.alias("labels"))
    eligible_df = materialize_and_clean_shuffle(
        label_arrays_df.filter(~exists("labels", isnull))
        .groupBy("doc_id")
        .agg(F.max("labels").alias("labels"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labelled-ids",
    )
    # Prefilter with a loose hash threshold so the limit need not merge every task's top rows.
    id_hash = xxhash64("doc_id")
    fraction = (2 * max_rows + 100) / max(eligible_df.count(), 1)
    sampled_df = (
        eligible_df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(max_rows)
    )
    examples = select_id_and_text(docs).join(broadcast(sampled_df), "doc_id")
    deduped_df = examples.groupBy("doc_id", "labels").agg(F.min("text").alias("text"))
    return materialize_and_clean_shuffle(
        deduped_df.groupBy("text").agg(F.max("labels").alias("labels")), "examples"
    )
