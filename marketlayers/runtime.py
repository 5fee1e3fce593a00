"""Helpers for shared scratch space, caching and scoped Spark configuration."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be shared by all executors and outlive them.

    Only a local session may fall back to a local temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="marketlayers-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, namespaced by application id."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_dir(spark)}/marketlayers/{app_id}/{label}-{uuid.uuid4().hex}"
    )


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so that every consumer sees the same rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet and read it back.

    Unlike `checkpoint_dataframe`, this allows column pruning and gives joins accurate size stats.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate for `df`. Tends to overestimate and runs no job."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the context. Lost partitions are recomputed from lineage.

    Contexts can be nested: only the outermost one unpersists.
    """
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
