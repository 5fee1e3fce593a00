"""Next-day forecasts: backtests on the last two weeks and predictions for the upcoming day."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    explode,
    lead,
    lit,
    sequence,
    sqrt,
    weekday,
    when,
)

from marketlayers.models.training import (
    EvaluationResult,
    area_under_roc,
    clip,
    feature_columns,
    fit_logistic_regression,
    fit_linear_regression,
    is_test_day,
    last_day,
    rolling_mean,
)
from marketlayers.operators.series import (
    coin_day_window,
    get_daily_closes,
    get_daily_volumes,
    previous_day_value,
)
from marketlayers.runtime import staged

log = logging.getLogger(__name__)

# A ratio of close to previous close outside this range counts as a large move.
ORDINARY_MOVE = (0.95, 1.05)


def _build_volume_features(volumes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return daily log volume with lagged features, plus the feature names.

    Volume reverts to its recent mean, tracks market cap and dips at weekends.
    """
    actual = col("actual_log_volume")
    previous = col("previous_log_volume")
    features = {
        **{
            f"to_mean_{days}d": rolling_mean(actual, -days, -1) - previous
            for days in (3, 7, 28)
        },
        "cap_growth": clip(
            previous_day_value("log_cap") - rolling_mean("log_cap", -28, -1), 1.0
        ),
        **{f"weekday_{n}": weekday("day") == n for n in range(1, 7)},
    }
    daily_df = (
        volumes.withColumns(
            {"actual_log_volume": F.log("volume"), "log_cap": F.log("market_cap")}
        )
        .withColumn("previous_log_volume", previous_day_value(actual))
        .select("id", "day", previous, actual, *feature_columns(features))
    )
    return staged(daily_df, "volume-features"), list(features)


def _fit_volume(train_df: DataFrame, features: list[str]) -> Column:
    previous = col("previous_log_volume")
    change = col("actual_log_volume") - previous
    return previous + fit_linear_regression(
        train_df.filter(change.isNotNull()), features, change
    )


def _build_move_features(closes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the daily `large_move` label with lagged features, plus the feature names.

    Volatility clusters, so the features measure the coin's move sizes over several lookbacks.
    """

    def log_volatility(days: int) -> Column:
        return F.log((rolling_mean("move", -days, -1) + 0.003) / 0.03)

    features = {
        **{f"unrest_{days}d": log_volatility(days) for days in (1, 3, 7, 28)},
        "large_share": rolling_mean(col("large_move").cast("int"), -28, -1),
    }
    ratio = col("ratio")
    daily_df = (
        closes.withColumn(
            "ratio", col("close_price") / previous_day_value("close_price")
        )
        .withColumn("large_move", ~ratio.between(*ORDINARY_MOVE))
        .withColumn("move", clip(F.abs(F.log(ratio)), 0.25))
        .select("id", "day", "large_move", *feature_columns(features))
    )
    return staged(daily_df, "move-features"), list(features)


def _fit_moves(train_df: DataFrame, features: list[str]) -> Column:
    return fit_logistic_regression(
        train_df.filter(col("large_move").isNotNull()), features, "large_move"
    )


def _root_mean_squared_error(prediction_col: str) -> Column:
    return sqrt(avg(F.pow(col(prediction_col) - col("actual_log_volume"), 2)))


def forecast_volume(bronze: DataFrame) -> EvaluationResult:
    """Forecast each coin's next-day log volume and compare it with a previous-day baseline."""
    daily_df, features = _build_volume_features(get_daily_volumes(bronze, "market_cap"))
    is_test = is_test_day(daily_df)
    previous = col("previous_log_volume")
    predicted = _fit_volume(daily_df.filter(~is_test), features).alias(
        "predicted_log_volume"
    )
    predictions = daily_df.filter(is_test & previous.isNotNull()).select(
        "id", "day", previous, "actual_log_volume", predicted
    )
    metrics = predictions.agg(
        _root_mean_squared_error("predicted_log_volume").alias("rmse"),
        _root_mean_squared_error("previous_log_volume").alias("baseline_rmse"),
    ).first()
    log.info("volume forecast on the test days: %s", metrics.asDict())
    return EvaluationResult(predictions, metrics.asDict())


def predict_large_moves(bronze: DataFrame) -> EvaluationResult:
    """Predict the probability that a coin closes more than 5% away from the previous day."""
    daily_df, features = _build_move_features(get_daily_closes(bronze))
    is_test = is_test_day(daily_df)
    probability = _fit_moves(daily_df.filter(~is_test), features).alias("probability")
    predictions = daily_df.filter(is_test & col("large_move").isNotNull()).select(
        "id", "day", "large_move", probability
    )
    metrics = {"area_under_roc": area_under_roc(predictions, "large_move")}
    log.info("large moves on the test days: %s", metrics)
    return EvaluationResult(predictions, metrics)


def _with_next_day(daily_df: DataFrame) -> DataFrame:
    """Append a placeholder row with null values for the day after each coin's last day."""
    value_cols = [name for name in daily_df.columns if name not in ("id", "day")]
    is_last = lead("day").over(coin_day_window()).isNull()
    return (
        daily_df.withColumn("reach", is_last.cast("int"))
        .withColumn("ahead", explode(sequence(lit(0), "reach")))
        .select(
            "id",
            date_add("day", "ahead").alias("day"),
            *(when(col("ahead") == 0, col(name)).alias(name) for name in value_cols),
        )
    )


def forecast_next_day(bronze: DataFrame) -> DataFrame:
    """Forecast next-day log volume and large-move probability for coins with a latest-day close.

    Both models train on the full history. Volume is null for coins not traded on the latest day.
    """
    moves, move_features = _build_move_features(
        _with_next_day(get_daily_closes(bronze))
    )
    volumes, volume_features = _build_volume_features(
        _with_next_day(get_daily_volumes(bronze, "market_cap"))
    )
    probability = _fit_moves(moves, move_features).alias("large_move_probability")
    volume = _fit_volume(volumes, volume_features).alias("predicted_log_volume")

    is_next_day = col("day") == last_day(moves)
    move_predictions = moves.filter(is_next_day).select("id", "day", probability)
    return move_predictions.join(
        volumes.filter(is_next_day).select("id", volume), "id", "left"
    )
