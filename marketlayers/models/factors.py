"""Common factors in daily coin returns, extracted by principal component analysis."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from marketlayers.analytics.correlation import MIN_RETURNS
from marketlayers.functions.vectors import to_matrix
from marketlayers.operators.series import build_return_vectors
from marketlayers.runtime import staged

_FACTORS_SCHEMA = "factor int, day date, loading double, explained_share double"


def _compute_gram_matrix(vectors: DataFrame, days: np.ndarray) -> np.ndarray:
    """Sum the vectors' outer products. The result grows with the number of days, not coins."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((len(days), len(days)))
        for batch in batches:
            matrix = to_matrix(batch["positions"], batch["values"], days)
            gram += matrix.T @ matrix
        yield pa.record_batch({"row": np.arange(len(days)), "products": list(gram)})

    gram_df = (
        vectors.select("positions", "values")
        .mapInArrow(compute_partial_gram, "row long, products array<double>")
        .groupBy("row")
        .agg(Summarizer.sum(array_to_vector(col("products"))))
    )
    gram_rows = dict(gram_df.collect())
    return np.array([gram_rows[row].toArray() for row in range(len(days))])


def return_factors(bronze: DataFrame, factors: int = 3) -> DataFrame:
    """Compute the top uncentred principal components of coin returns, one row per factor and day.

    Coins are equally weighted. A factor's sign is chosen to make its largest loading positive.
    """
    vectors = staged(build_return_vectors(bronze, MIN_RETURNS), "return-vectors")
    day_rows = vectors.select(explode("positions")).distinct().collect()
    days = np.sort([row[0] for row in day_rows])
    if not len(days):
        return bronze.sparkSession.createDataFrame([], _FACTORS_SCHEMA)

    gram = _compute_gram_matrix(vectors, days)
    variance_ratios, eigenvectors = np.linalg.eigh(gram / np.trace(gram))
    variance_ratios = variance_ratios[::-1][:factors]
    loadings = eigenvectors.T[::-1][:factors]
    largest = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1, keepdims=True), axis=1
    )
    columns = {
        "factor": np.repeat(np.arange(len(variance_ratios)) + 1, len(days)),
        "day": np.tile(days.astype("datetime64[D]"), len(variance_ratios)),
        "loading": (loadings * np.sign(largest)).ravel(),
        "explained_share": np.repeat(variance_ratios.clip(min=0), len(days)),
    }
    return bronze.sparkSession.createDataFrame(pa.table(columns), _FACTORS_SCHEMA)
