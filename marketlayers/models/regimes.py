"""Detect calm and turbulent market regimes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    log,
    signum,
    stddev_samp,
    try_divide,
    weekday,
)

from marketlayers.models.training import clip
from marketlayers.operators.series import (
    get_daily_closes,
    previous_day_value,
    log_return,
)

# Daily model inputs. The first has a state-dependent mean. The others are zero-mean, and only
# their variance may differ between states.
_SIGNALS = ("dispersion", "clipped_return", "breadth", "clipped_volume_change")
# Per-signal scale floors, so that standardisation does not amplify near-constant signals.
_MIN_SCALES = (0.5, 0.005, 0.2, 0.25)

# Transition pseudo-counts, giving a prior expected regime duration of 20 days.
_PRIOR_TRANSITIONS = np.array([[95.0, 5.0], [5.0, 95.0]])
# Weight of each state's pooled prior, in days. Stops a state collapsing onto a few outliers.
_PRIOR_DAYS = 5
# Added to the covariance diagonal, so that nearly collinear signals are not double-counted.
_NOISE = 0.1
# Clip signals to this many standard deviations, so that a single crash cannot form its own state.
_MAX_DEVIATION = 2.5
_MAX_ITERATIONS = 200


def build_daily_market_signals(bronze: DataFrame) -> DataFrame:
    """Aggregate all coins' returns and volumes to one row per day.

    Returns are scaled by each coin's mean absolute return, so results do not depend on which coins
    were quoted. `unrest` is their mean magnitude and `dispersion` their standard deviation.
    `breadth` is the share of advancers minus decliners, and `volume_change` the mean day-over-day
    change in log volume, net of the weekday average. The `clipped_` means clip each coin's value
    before averaging, so that bad data cannot skew the fit.
    """
    change = col("clipped_return")
    log_volume = log("total_volume")
    mean_abs_return = avg(F.abs(change)).over(Window.partitionBy("id"))
    daily_df = (
        get_daily_closes(bronze, "total_volume")
        .withColumns(
            {
                "log_return": log_return(),
                "volume_change": log_volume - previous_day_value(log_volume),
            }
        )
        .filter(col("log_return").isNotNull())
        .withColumn("clipped_return", clip(col("log_return"), 0.3))
        .withColumn("move", clip(try_divide(change, mean_abs_return), 6.0))
        .groupBy("day")
        .agg(
            count("*").alias("coins"),
            avg("log_return").alias("mean_return"),
            avg(F.abs("move")).alias("unrest"),
            stddev_samp("move").alias("dispersion"),
            avg(signum(change)).alias("breadth"),
            avg("volume_change").alias("volume_change"),
            avg(change).alias("clipped_return"),
            avg(clip(col("volume_change"), 2.0)).alias("clipped_volume_change"),
        )
    )
    weekday_window = Window.partitionBy(weekday("day"))
    volume_cols = ("volume_change", "clipped_volume_change")
    deseasonalised = {
        name: col(name) - avg(name).over(weekday_window) for name in volume_cols
    }
    return daily_df.withColumns(deseasonalised).fillna(0.0)


def _standardise_signals(days: pa.Table) -> np.ndarray:
    """Standardise daily signals, shrinking less reliable low-coverage days towards the mean."""
    signals = np.column_stack([days[name] for name in _SIGNALS])
    coin_counts = days["coins"].to_numpy()
    coverage = (coin_counts / np.median(coin_counts)).clip(max=1)
    centred = (signals - np.average(signals, axis=0, weights=coverage)) * coverage[
        :, None
    ]
    scales = np.maximum(centred.std(axis=0), _MIN_SCALES)
    return (centred / scales).clip(-_MAX_DEVIATION, _MAX_DEVIATION)


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _emission_likelihoods(signals: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
    """Fit a posterior-weighted Gaussian per state and return each day's relative likelihoods."""
    pooled_cov = signals.T @ signals / len(signals)
    neg_log_likelihoods = []
    for weights in posteriors.T:
        total_weight = weights.sum() + _PRIOR_DAYS
        centred = signals.copy()
        centred[:, 0] -= weights @ signals[:, 0] / total_weight
        covariance = (
            (weights * centred.T) @ centred + _PRIOR_DAYS * pooled_cov
        ) / total_weight
        covariance += _NOISE * np.eye(len(pooled_cov))
        sq_distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        neg_log_likelihoods.append(
            (sq_distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    return np.exp(np.min(neg_log_likelihoods, axis=0) - neg_log_likelihoods).T


def estimate_turbulence(days: pa.Table) -> np.ndarray:
    """Estimate each day's probability of turbulence with a two-state hidden Markov model.

    `days` must be sorted by date. The model is fitted with the Baum-Welch algorithm, initialised
    from weeks of high and low volatility (`unrest`). The more volatile fitted state is turbulent.
    """
    volatility = days["unrest"].to_numpy()
    if len(days) < 2 or np.ptp(volatility) < 1e-9:
        return np.zeros(len(days))
    signals = _standardise_signals(days)
    excess_volatility = volatility - volatility.mean()
    posteriors = np.eye(2)[
        (np.convolve(excess_volatility, np.ones(7))[3:-3] > 0).astype(int)
    ]
    transitions = _normalise(_PRIOR_TRANSITIONS)
    for _ in range(_MAX_ITERATIONS):
        emissions = _emission_likelihoods(signals, posteriors)
        forward = _normalise(emissions)
        backward = np.ones_like(emissions)
        for day in range(1, len(signals)):
            forward[day] = _normalise(forward[day - 1] @ transitions * emissions[day])
            backward[-day - 1] = _normalise(
                transitions @ (emissions[-day] * backward[-day])
            )
        joint = (
            forward[:-1, :, None] * transitions * (emissions * backward)[1:, None, :]
        )
        expected_counts = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        transitions = _normalise(expected_counts + _PRIOR_TRANSITIONS)
        prev_posteriors = posteriors
        posteriors = _normalise(forward * backward)
        if np.abs(posteriors - prev_posteriors).max() < 1e-7:
            break
    return posteriors[:, (excess_volatility @ posteriors).argmax()]


def detect_regimes(bronze: DataFrame) -> DataFrame:
    """Return daily market signals with the `regime`, `phase` number and phase start date.

    Only daily aggregates are collected for the fit, so driver memory scales with the day count.
    """
    days = build_daily_market_signals(bronze).toArrow().sort_by("day")
    probability = estimate_turbulence(days)
    is_turbulent = probability > 0.5
    is_change = np.diff(is_turbulent, prepend=is_turbulent[:1])
    start_indices = np.maximum.accumulate(np.where(is_change, np.arange(len(days)), 0))
    labels = {
        "turbulence": pa.array(probability),
        "regime": pa.array(np.where(is_turbulent, "turbulent", "calm"), pa.string()),
        "is_change": pa.array(is_change),
        "phase": pa.array(1 + is_change.cumsum(), pa.int32()),
        "phase_start": days["day"].take(start_indices),
    }
    columns = {
        name: days[name] for name in days.column_names if "clipped" not in name
    } | labels
    return bronze.sparkSession.createDataFrame(pa.table(columns))
