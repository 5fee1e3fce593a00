"""Correlations of daily returns between coins and against the market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, count, max_by, when

from marketlayers.functions.statistics import correlation, slope
from marketlayers.operators.graph import spanning_forest
from marketlayers.operators.ranking import market_cap_order
from marketlayers.operators.series import (
    get_daily_closes,
    compute_daily_returns,
    previous_day_value,
    build_return_vectors,
)
from marketlayers.operators.similarity import similar_pairs

# Number of coins on the first page of the market listing.
TRACKED_COINS = 100
# The matrix grows quadratically; use `find_correlated_coins` to search the whole market.
MAX_TRACKED_COINS = 1_000

# Minimum number of daily returns needed for a meaningful estimate.
MIN_RETURNS = 20


def tracked_correlations(bronze: DataFrame, coins: int = TRACKED_COINS) -> DataFrame:
    """Compute the correlation matrix of the largest coins, using each pair's overlapping days.

    Coins are selected before the self-join, so pairs per day are bounded regardless of market size.
    """
    if coins > MAX_TRACKED_COINS:
        raise ValueError(
            f"a correlation matrix covers at most {MAX_TRACKED_COINS} coins"
        )
    closes = get_daily_closes(bronze, "market_cap")
    latest_caps = closes.groupBy("id").agg(
        max_by("market_cap", "day").alias("market_cap")
    )
    tracked_ids = latest_caps.orderBy(*market_cap_order("id")).limit(coins).select("id")
    tracked_closes = closes.join(broadcast(tracked_ids), "id")
    returns = compute_daily_returns(tracked_closes).select("day", "id", "log_return")
    return (
        returns.toDF("day", "id_a", "return_a")
        .join(returns.toDF("day", "id_b", "return_b"), "day")
        .filter(col("id_a") < col("id_b"))
        .groupBy("id_a", "id_b")
        .agg(
            count("*").cast("int").alias("common_days"),
            correlation("return_a", "return_b").alias("correlation"),
        )
        .filter(col("common_days") >= MIN_RETURNS)
    )


def correlation_tree(bronze: DataFrame, coins: int = TRACKED_COINS) -> DataFrame:
    """Build the maximum spanning forest of the correlations between the largest coins.

    Correlations are compared at 9 decimals, so that the order of summation cannot change the tree.
    """
    edges = (
        tracked_correlations(bronze, coins)
        .dropna(subset=["correlation"])
        .drop("common_days")
    )
    return spanning_forest(
        edges, [F.round("correlation", 9).desc(), asc("id_a"), asc("id_b")]
    )


def market_beta(bronze: DataFrame) -> DataFrame:
    """Compute each coin's beta and correlation against the cap-weighted market return."""
    weight = previous_day_value(
        when(col("market_cap") > 0, col("market_cap").cast("double"))
    )
    returns = compute_daily_returns(
        get_daily_closes(bronze, "market_cap").withColumn("weight", weight)
    )
    weighted_mean = F.sum(col("weight") * col("log_return")) / F.sum("weight")
    market_returns = (
        returns.groupBy("day").agg(weighted_mean.alias("market_return")).dropna()
    )
    # Safe to broadcast: there is only one row per day.
    return (
        returns.join(broadcast(market_returns), "day")
        .groupBy("id")
        .agg(
            count("*").cast("int").alias("return_days"),
            slope("log_return", "market_return").alias("beta"),
            correlation("log_return", "market_return").alias("correlation"),
        )
        .filter(col("return_days") >= MIN_RETURNS)
    )


def find_correlated_coins(bronze: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Find pairs of coins with highly similar return vectors across the whole market."""
    return similar_pairs(build_return_vectors(bronze, MIN_RETURNS), threshold)
