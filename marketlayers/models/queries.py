"""Entry points that train and apply the models on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlayers.models import (
    anomalies,
    delistings,
    factors,
    forecasts,
    regimes,
    segments,
)
from marketlayers.sources.inputs import BRONZE_QUOTES


def forecast_next_day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's day-ahead forecast and actual log volume for the last 14 days.

    Trains a linear regression on the earlier days and logs its RMSE alongside that of a naive
    previous-day baseline.
    """
    return forecasts.forecast_volume(BRONZE_QUOTES.read(spark, data_dir)).predictions


def predict_large_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's probability of moving over 5%, and the outcome, for the last 14 days.

    Trains a logistic regression on the earlier days and logs its ROC AUC.
    """
    return forecasts.predict_large_moves(
        BRONZE_QUOTES.read(spark, data_dir)
    ).predictions


def predict_delistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's daily out-of-fold probability of being delisted within a week.

    Features use only quotes up to that day. The held-out ROC AUC is logged.
    """
    return delistings.predict_delistings(
        BRONZE_QUOTES.read(spark, data_dir)
    ).predictions


def next_day_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each coin's log volume and large-move probability for the day after the data ends.

    Uses the models from `forecast_next_day_volume` and `predict_large_moves`, trained on the full
    history. Run it after the latest day's sweep has been ingested.
    """
    return forecasts.forecast_next_day(BRONZE_QUOTES.read(spark, data_dir))


def delisting_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin quoted on the latest day with its probability of delisting within a week.

    Applies the model evaluated by `predict_delistings` to coins whose outcome is not yet known.
    """
    return delistings.delisting_watchlist(BRONZE_QUOTES.read(spark, data_dir))


def cluster_coins_by_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins into five clusters by size, liquidity and price movement.

    The clusters serve as peer groups for comparison. A coin needs at least ten complete quotes.
    """
    return segments.cluster_coins(BRONZE_QUOTES.read(spark, data_dir))


def market_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of daily coin returns.

    The first is usually the market factor; its explained share measures how much coins co-move.
    """
    return factors.return_factors(BRONZE_QUOTES.read(spark, data_dir))


def score_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every silver row.

    Unlike fixed single-column rules, this scores price, market cap, volume, supply and freshness
    jointly, and reports the feature with the largest deviation.
    """
    return anomalies.score_quotes(BRONZE_QUOTES.read(spark, data_dir))


def detect_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each market day as calm or turbulent and flag regime changes.

    A hidden Markov model learns the two states from the volatility of market return, breadth and
    volume, and from the cross-sectional dispersion of coin returns.
    """
    return regimes.detect_regimes(BRONZE_QUOTES.read(spark, data_dir))
