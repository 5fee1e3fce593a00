"""Exact sliding-window minimum and maximum in linear time, regardless of row density."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when, zeroifnull

from marketlayers.functions.times import floor_micros
from marketlayers.operators.timeline import (
    Timeline,
    aggregate_preceding,
    aggregate_following,
)


def trailing_extremes(
    timeline: Timeline, value_col: str, window_micros: int
) -> DataFrame:
    """Add the per-key `high`, `low` and count (`rows`) over each row's trailing `window_micros`.

    A sliding frame would recompute the aggregate for every row. Instead, time is split into
    periods of the window's length (van Herk, 1992), so each window is a prefix of the current
    period plus a suffix of the previous one. To compute the suffix, every row is duplicated at the
    time it expires from the window: the suffix is the rows that expire later in the current period.
    """
    is_original = col("is_original")
    entering = when(is_original, col(value_col))
    expiring = when(~is_original, col(value_col))
    return (
        timeline.with_copies(window_micros)
        .with_columns(_period=floor_micros(timeline.time, window_micros))
        .scan(
            within=["_period"],
            _high_so_far=aggregate_preceding(F.max, entering),
            _low_so_far=aggregate_preceding(F.min, entering),
            _rows_so_far=aggregate_preceding(F.sum, is_original.cast("long")),
            _high_rest=aggregate_following(F.max, expiring),
            _low_rest=aggregate_following(F.min, expiring),
            _rows_rest=aggregate_following(F.sum, (~is_original).cast("long")),
        )
        .rows()
        .filter(is_original)
        .select(
            *timeline.quiet.columns,
            greatest(value_col, "_high_so_far", "_high_rest").alias("high"),
            least(value_col, "_low_so_far", "_low_rest").alias("low"),
            (1 + zeroifnull("_rows_so_far") + zeroifnull("_rows_rest")).alias("rows"),
        )
    )
