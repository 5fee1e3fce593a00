"""Anomaly scoring for silver quotes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    log,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
)

from marketlayers.functions.numbers import sorted_array_median
from marketlayers.functions.times import ingested_at, ingestion_day, seconds_between
from marketlayers.models.training import weighted_sum
from marketlayers.operators.series import coin_day_window
from marketlayers.operators.silver import build_silver
from marketlayers.runtime import staged
from marketlayers.schema import SNAPSHOT_COL

OUTPUT_COLUMNS = (
    SNAPSHOT_COL,
    "id",
    "symbol",
    "current_price",
    "market_cap",
    "total_volume",
    "circulating_supply",
    "last_updated",
)

# A coin's daily baseline is its rolling median over this many days before and after.
_NEARBY_DAYS = 3
# The middle 80% of a normal distribution spans this many standard deviations.
_INTERDECILE_SIGMAS = 2.563
# Scale floor: deviations under about 2% are never anomalous, even for near-constant features.
_MIN_SCALE = 0.02
# Estimate covariance only from quotes whose robust z-scores are all within this limit.
_INLIER_Z_LIMIT = 4.0
_SHRINKAGE = 0.2


def _build_deviation_features(bronze: DataFrame) -> DataFrame:
    """Build log-scale features for each quote; null where an input is missing.

    Four features measure deviation from the coin's rolling baseline. The other two compare market
    cap with price times supply and measure the quote's age.
    """
    levels = {
        "price": log("current_price"),
        "cap": log(greatest("market_cap", lit(1))),
        "volume": asinh("total_volume"),
        "supply": log("circulating_supply"),
    }
    quotes = build_silver(bronze).select(*OUTPUT_COLUMNS, ingestion_day().alias("day"))
    window = coin_day_window().rangeBetween(-_NEARBY_DAYS, _NEARBY_DAYS)
    baselines = (
        quotes.groupBy("id", "day")
        .agg(*(avg(level).alias(name) for name, level in levels.items()))
        .withColumns(
            {name: sort_array(collect_list(name).over(window)) for name in levels}
        )
        .withColumns({name: sorted_array_median(col(name)) for name in levels})
    )
    return quotes.join(baselines, ["id", "day"], "left").select(
        *OUTPUT_COLUMNS,
        *((level - col(name)).alias(name) for name, level in levels.items()),
        (levels["cap"] - levels["price"] - levels["supply"]).alias("cap_consistency"),
        asinh(seconds_between("last_updated", ingested_at()) / 60).alias("freshness"),
    )


def _robust_z_scores(quotes: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    """Return each feature's robust z-score, based on its median and interdecile range."""
    deciles = quotes.agg(
        *(percentile_approx(f, [0.1, 0.5, 0.9], 1000) for f in features)
    ).first()
    z_scores = {}
    for name, quantiles in zip(features, deciles):
        p10, median, p90 = quantiles or (0.0, 0.0, 0.0)
        scale = max((p90 - p10) / _INTERDECILE_SIGMAS, _MIN_SCALE)
        z_scores[name] = coalesce((col(name) - median) / scale, lit(0.0))
    return z_scores


def _mahalanobis_distance(scaled_df: DataFrame, features: Sequence[str]) -> Column:
    """Return the Mahalanobis distance, using second moments estimated from the inliers."""
    inliers = scaled_df.filter(greatest(*map(F.abs, features)) <= _INLIER_Z_LIMIT)
    tril = np.tril_indices(len(features))
    products = (avg(col(features[i]) * col(features[j])) for i, j in zip(*tril))
    moments = np.zeros((len(features), len(features)))
    moments[tril] = moments.T[tril] = [
        mean or 0.0 for mean in inliers.agg(*products).first()
    ]
    shrunk_cov = (1 - _SHRINKAGE) * moments + _SHRINKAGE * np.eye(len(features))
    whitening = np.linalg.inv(np.linalg.cholesky(shrunk_cov))
    return sqrt(sum(F.pow(weighted_sum(weights, features), 2) for weights in whitening))


def score_quotes(bronze: DataFrame, review_from: float = 10.0) -> DataFrame:
    """Return every silver row with its `anomaly_score` and its most anomalous feature.

    Scores are roughly in standard deviations: 2 is typical, and `review_from` or higher sets
    `needs_review`. Scoring looks ahead to later days, so use it for review, not forecasting.
    """
    quotes = staged(_build_deviation_features(bronze), "deviations")
    features = [name for name in quotes.columns if name not in OUTPUT_COLUMNS]
    scaled_df = quotes.withColumns(_robust_z_scores(quotes, features))
    max_deviation = greatest(
        *(
            struct(F.abs(name).alias("size"), lit(name).alias("name"))
            for name in features
        )
    )
    return scaled_df.select(
        *OUTPUT_COLUMNS,
        _mahalanobis_distance(scaled_df, features).alias("anomaly_score"),
        max_deviation["name"].alias("main_deviation"),
    ).withColumn("needs_review", col("anomaly_score") >= review_from)
