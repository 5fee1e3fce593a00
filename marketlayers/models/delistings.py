"""Predict which coins are about to be delisted from the feed."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lit,
    log1p,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from marketlayers.functions.times import parse_iso, seconds_between
from marketlayers.models.training import (
    EvaluationResult,
    area_under_roc,
    clip,
    feature_columns,
    fit_logistic_regression,
    is_test_day,
    last_day,
    rolling_mean,
)
from marketlayers.operators.ranking import max_per_group
from marketlayers.operators.series import get_valid_quotes
from marketlayers.runtime import staged

log = logging.getLogger(__name__)

HORIZON_DAYS = 7


def _compute_daily_activity(bronze: DataFrame) -> DataFrame:
    """Compute volume, turnover and staleness from each coin's last quote of each day."""
    quote_cols = ["observed_at", "price", "market_cap", "total_volume", "last_updated"]
    age = seconds_between(parse_iso(col("last_updated")), "observed_at")
    return max_per_group(get_valid_quotes(bronze), ["id", "day"], quote_cols).select(
        "id",
        "day",
        F.log("total_volume").alias("volume"),
        # Relative to a baseline daily turnover of 5% of market cap.
        clip(F.log(try_divide(20 * col("total_volume"), "market_cap")), 6).alias(
            "turnover"
        ),
        clip(log1p(F.abs(age) / 60), 8).alias("staleness"),
    )


def _build_delisting_features(bronze: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return point-in-time features and `delisted_soon` per coin and day, plus the feature names.

    Trading volume declines and quotes go stale before a coin is delisted.
    """
    start = Window.unboundedPreceding
    features = {
        "turnover_3d": rolling_mean("turnover", -2, 0),
        "turnover_trend": rolling_mean("turnover", -2, 0)
        - rolling_mean("turnover", start, 0),
        "volume_today": col("volume") - rolling_mean("volume", -27, 0),
        "volume_trend": rolling_mean("volume", -6, 0) - rolling_mean("volume", -27, 0),
        "untraded": col("volume").isNull(),
        "staleness_3d": rolling_mean("staleness", -2, 0),
        "staleness_trend": rolling_mean("staleness", -6, 0)
        - rolling_mean("staleness", start, 0),
    }
    days_left = datediff(F.max("day").over(Window.partitionBy("id")), "day")
    label = (days_left <= HORIZON_DAYS).alias("delisted_soon")
    daily_df = _compute_daily_activity(bronze).select(
        "id", "day", label, *feature_columns(features)
    )
    return staged(daily_df, "delisting-features"), list(features)


def predict_delistings(bronze: DataFrame, folds: int = 3) -> EvaluationResult:
    """Predict, per coin and day, the probability that the coin's final quote is within a week.

    Uses cross-validation grouped by coin: each fold is scored by a model trained on the others.
    The last two weeks are excluded, because a coin missing in that period may still reappear.
    """
    daily_df, features = _build_delisting_features(bronze)
    examples = daily_df.filter(~is_test_day(daily_df))
    fold = pmod(xxhash64("id"), lit(folds))

    def fit_fold(n: int) -> Column:
        train_df = examples.filter(fold != n)
        return when(
            fold == n, fit_logistic_regression(train_df, features, "delisted_soon")
        )

    # Each fit runs many short sequential jobs, so fit folds concurrently to reduce idle time.
    spark = bronze.sparkSession
    with ThreadPoolExecutor(folds) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fold), n)
            for n in range(folds)
        ]
    probability = coalesce(*(future.result() for future in futures)).alias(
        "probability"
    )
    predictions = examples.select("id", "day", "delisted_soon", probability)
    metrics = {"area_under_roc": area_under_roc(predictions, "delisted_soon")}
    log.info("delistings of held-out coins: %s", metrics)
    return EvaluationResult(predictions, metrics)


def delisting_watchlist(bronze: DataFrame) -> DataFrame:
    """Return each coin quoted on the latest day with its probability of delisting within a week.

    Trains one model on all coins, excluding the last two weeks, whose labels are not yet final.
    """
    daily_df, features = _build_delisting_features(bronze)
    probability = fit_logistic_regression(
        daily_df.filter(~is_test_day(daily_df)), features, "delisted_soon"
    )
    latest_df = daily_df.filter(col("day") == last_day(daily_df))
    return latest_df.select("id", "day", probability.alias("probability"))
