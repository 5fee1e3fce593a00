"""Registry of built-in queries, keyed by name. Each runs on a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlayers.analytics import queries as analytics
from marketlayers.models import queries as models
from marketlayers.operators import queries as operators
from marketlayers.plans import queries as plans
from marketlayers.quality import queries as quality
from marketlayers.sources import queries as sources
from marketlayers.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, sources, operators, quality, analytics, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
