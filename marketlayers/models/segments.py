"""Cluster coins by market behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, log1p, stddev_pop, struct

from marketlayers.models.training import as_vector
from marketlayers.operators.series import get_valid_quotes
from marketlayers.runtime import staged

MIN_QUOTES = 10
FEATURES = ("log_cap", "log_turnover", "log_move")


def build_behaviour_features(bronze: DataFrame) -> DataFrame:
    """Compute each coin's mean log-scale market cap, turnover and absolute price change."""
    cap = col("market_cap")
    volume = col("total_volume")
    change = col("change_24h")
    return (
        get_valid_quotes(bronze)
        .filter((cap > 0) & (volume > 0) & change.isNotNull())
        .groupBy("id")
        .agg(
            avg(log(cap)).alias("log_cap"),
            avg(log(volume) - log(cap)).alias("log_turnover"),
            avg(log1p(F.abs(change))).alias("log_move"),
            count("*").alias("quotes"),
        )
        .filter(col("quotes") >= MIN_QUOTES)
        .drop("quotes")
    )


def _standardise_features(coins: DataFrame) -> list[Column]:
    """Scale features to mean 0 and variance 1, dropping any that vary only by rounding error."""
    moments = coins.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev is not None and stddev > 1e-12
    ]


def cluster_coins(bronze: DataFrame, clusters: int = 5, seed: int = 1) -> DataFrame:
    """Return each coin's behaviour features and k-means `cluster`, weighting features equally."""
    coins = staged(build_behaviour_features(bronze), "behaviour")
    features = _standardise_features(coins)
    if not features:
        return coins.withColumn("cluster", lit(0))
    features_df = coins.select("*", as_vector(features))
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
