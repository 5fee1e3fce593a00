"""Split detection and split-adjusted coin prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lag,
    last,
    lit,
    product,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from marketlayers.functions.frames import (
    preceding_frame,
    cumulative_frame,
    unbounded_frame,
)
from marketlayers.operators.series import coin_day_window, get_daily_closes


def _ratio_magnitude(ratio: Column) -> Column:
    """Return the greater of a ratio and its reciprocal."""
    return greatest(ratio, try_divide(lit(1.0), ratio))


def adjust_prices_for_splits(
    bronze: DataFrame, min_factor: float = 2.0, max_value_change: float = 1.5
) -> DataFrame:
    """Restate each close in current units so that a split does not look like a crash.

    A split is a supply change of `min_factor` or more, in either direction, that a single price
    move offsets to within a factor of `max_value_change`. `split_factor` (new units per old unit)
    is set on the day of that move. The move may precede the supply change, while supply is unknown,
    or follow it, when a stale price first updates. If several moves qualify, the one that best
    offsets the supply change is used.
    """
    price, day, supply_ratio, price_ratio = map(
        col, ("close_price", "day", "factor", "step")
    )
    supply = when(col("circulating_supply") > 0, col("circulating_supply"))
    asc_window = coin_day_window()
    desc_window = Window.partitionBy("id").orderBy(desc("day"))

    def at_previous_supply(value: Column) -> Column:
        return last(when(supply.isNotNull(), value), ignorenulls=True).over(
            preceding_frame(asc_window)
        )

    def value_change(move: Column) -> Column:
        return _ratio_magnitude(supply_ratio * move.step)

    def offsets_supply_change(move: Column) -> Column:
        in_date_range = (move.day > col("known_on")) & (
            move.day <= coalesce("moves_on", day)
        )
        return in_date_range & (value_change(move) <= max_value_change)

    large_move = when(
        _ratio_magnitude(price_ratio) >= min_factor / max_value_change,
        struct(day, price_ratio),
    )
    candidates = transform(
        F.filter("steps", offsets_supply_change),
        lambda move: struct(value_change(move), move.day.alias("day")),
    )
    detected_split = when(
        _ratio_magnitude(supply_ratio) >= min_factor,
        struct(array_min(candidates).day.alias("day"), supply_ratio),
    )
    same_day_splits = F.filter("splits", lambda split: split.day == day)
    daily_factor = aggregate(
        same_day_splits, lit(1.0), lambda acc, split: acc * split.factor
    )
    adjustment_factor = coalesce(
        product("split_factor").over(preceding_frame(desc_window)), lit(1.0)
    )
    return (
        get_daily_closes(bronze, "circulating_supply")
        .withColumns(
            {
                "factor": supply / at_previous_supply(supply),
                "known_on": at_previous_supply(day),
                "step": price / lag(price).over(asc_window),
            }
        )
        .withColumns(
            {
                "moves_on": F.min(when(price_ratio != 1, day)).over(
                    cumulative_frame(desc_window)
                ),
                "steps": collect_list(large_move).over(unbounded_frame(desc_window)),
            }
        )
        .withColumn("split", detected_split)
        .withColumn("splits", collect_list("split").over(unbounded_frame(desc_window)))
        .withColumn("split_factor", when(size(same_day_splits) > 0, daily_factor))
        .select(
            "id",
            day,
            price,
            "split_factor",
            (price / adjustment_factor).alias("adjusted_price"),
        )
    )
