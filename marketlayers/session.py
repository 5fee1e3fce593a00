"""SparkSession factory for the jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    # Results do not depend on the time zone; this only displays timestamps in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat the same stages, so let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying `overrides` on top of the defaults.

    Set the master, memory and shuffle partitions through `spark-submit` or `overrides`.
    """
    builder = SparkSession.builder.appName("marketlayers")
    return builder.config(map={**DEFAULTS, **(overrides or {})}).getOrCreate()
