"""Recursive trend indicators (EMA and RSI) over each coin's daily closes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, try_divide

from marketlayers.operators.series import get_daily_closes

EMA_SPANS = (12, 26)
RSI_SPAN = 14


def _compute_ema(values: np.ndarray, lengths: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the EMA of each concatenated series in `values`, vectorised across series."""
    starts = np.cumsum(lengths) - lengths
    ema = values.copy()
    for step in range(1, lengths.max(initial=0)):
        indices = starts[lengths > step] + step
        ema[indices] = alpha * values[indices] + (1 - alpha) * ema[indices - 1]
    return ema


def _compute_indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["closes"].value_lengths().to_numpy()
        days, closes = batch["closes"].flatten().flatten()
        prices = closes.to_numpy()
        deltas = np.diff(prices, prepend=0.0)
        deltas[np.cumsum(lengths) - lengths] = 0.0
        yield pa.record_batch(
            {
                "id": batch["id"].take(np.repeat(np.arange(len(lengths)), lengths)),
                "day": days,
                "close_price": prices,
                **{
                    f"ema_{n}": _compute_ema(prices, lengths, 2 / (n + 1))
                    for n in EMA_SPANS
                },
                "gain": _compute_ema(
                    np.where(deltas > 0, deltas, 0.0), lengths, 1 / RSI_SPAN
                ),
                "loss": _compute_ema(
                    np.where(deltas < 0, -deltas, 0.0), lengths, 1 / RSI_SPAN
                ),
            }
        )


def trend_signals(bronze: DataFrame) -> DataFrame:
    """Compute two exponential moving averages and the relative strength index for each close.

    Each value depends on the previous one, which window functions cannot express. With one close
    per day, a coin's series fits in a small array, and each task processes many coins at once.
    """
    series = (
        get_daily_closes(bronze)
        .groupBy("id")
        .agg(sort_array(collect_list(struct("day", "close_price"))).alias("closes"))
    )
    metric_columns = ["close_price", *(f"ema_{n}" for n in EMA_SPANS), "gain", "loss"]
    schema = ", ".join(
        ["id string", "day date", *(f"{name} double" for name in metric_columns)]
    )
    rsi = try_divide(100 * col("gain"), col("gain") + col("loss"))
    return (
        series.mapInArrow(_compute_indicators, schema)
        .withColumn(f"strength_{RSI_SPAN}", rsi)
        .drop("gain", "loss")
    )
