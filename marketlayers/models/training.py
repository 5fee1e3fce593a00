"""Fit linear models with MLlib and apply them as plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_sub,
    exp,
    floor,
    lit,
    try_divide,
    when,
)

from marketlayers.operators.series import coin_day_window

TEST_DAYS = 14

# A small L2 penalty keeps coefficients finite under collinearity or perfect separation.
_L2_PENALTY = 1e-3

_ROC_BINS = 100_000


class EvaluationResult(NamedTuple):
    """Held-out predictions and their evaluation metrics. Undefined metrics are None."""

    predictions: DataFrame
    quality: dict[str, float | None]


def clip(value: Column, limit: float) -> Column:
    """Clip `value` to `[-limit, limit]`, so that an outlier cannot dominate a fit."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def rolling_mean(value: Column | str, start: int, end: int) -> Column:
    """Average per coin over calendar-day offsets `start` to `end`; negative offsets look back."""
    return avg(value).over(coin_day_window().rangeBetween(start, end))


def feature_columns(features: Mapping[str, Column]) -> list[Column]:
    """Cast features to double and fill nulls with 0. Each is defined so that 0 is neutral."""
    return [
        coalesce(f.cast("double"), lit(0.0)).alias(name) for name, f in features.items()
    ]


def last_day(df: DataFrame) -> Column:
    """Return the latest `day` in `df` as a literal, to allow predicate pushdown."""
    return lit(df.agg(F.max("day")).first()[0]).cast("date")


def is_test_day(df: DataFrame) -> Column:
    """Return whether a row's `day` is within the last `TEST_DAYS` calendar days of `df`."""
    return col("day") > date_sub(last_day(df), TEST_DAYS)


def as_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*features)).alias("features")


def weighted_sum(
    weights: Sequence[float], cols: Sequence[str], intercept: float = 0.0
) -> Column:
    return sum((float(w) * col(name) for w, name in zip(weights, cols)), lit(intercept))


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[str], target: Column
) -> Column:
    """Fit a linear regression on `target` and return its prediction; 0 if `train_df` is empty."""
    if train_df.isEmpty():
        return lit(0.0)
    examples = train_df.select(as_vector(features), target.alias("label"))
    model = LinearRegression(solver="normal", regParam=_L2_PENALTY).fit(examples)
    return weighted_sum(model.coefficients, features, model.intercept)


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return its probability column; 0.5 if `train_df` is empty."""
    if train_df.isEmpty():
        return lit(0.5)
    examples = train_df.select(
        as_vector(features), col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(family="binomial", regParam=_L2_PENALTY, tol=1e-4).fit(
        examples
    )
    return 1 / (1 + exp(-weighted_sum(model.coefficients, features, model.intercept)))


def area_under_roc(predictions: DataFrame, label_col: str) -> float | None:
    """Compute the ROC AUC of `probability` against the boolean `label_col`.

    Rows are binned by probability rather than sorted, and rows in the same bin count as ties.
    Returns None unless both classes are present.
    """
    bins = predictions.groupBy(floor(col("probability") * _ROC_BINS).alias("step")).agg(
        count_if(col(label_col)).cast("double").alias("hits"),
        count_if(~col(label_col)).cast("double").alias("misses"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("step")) - col("misses") / 2
    auc = try_divide(
        F.sum(col("hits") * col("beaten")), F.sum("hits") * F.sum("misses")
    )
    return bins.withColumn("beaten", negatives_below).agg(auc).first()[0]
