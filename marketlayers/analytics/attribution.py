"""Attribution of changes in total market cap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, when, zeroifnull

from marketlayers.functions.numbers import exact_sum
from marketlayers.operators.series import (
    global_period_window,
    get_daily_closes,
    previous_day_value,
)


def market_cap_attribution(bronze: DataFrame) -> DataFrame:
    """Decompose the day-over-day change in total market cap into four components.

    For coins present on both days, `price_effect` is the change in value at the previous day's
    supply and `supply_effect` is the remainder. `entered_cap` and `exited_cap` cover coins present
    on only one of the days. Only closes with a positive market cap are included.
    """
    cap = col("market_cap")
    previous_cap = col("previous_cap")
    repriced_cap = previous_cap * (col("close_price") / col("previous_price"))
    lagged_cols = {
        "previous_cap": previous_day_value(cap),
        "previous_price": previous_day_value("close_price"),
    }
    daily_totals = (
        get_daily_closes(bronze, "market_cap")
        .filter(cap > 0)
        .withColumns(lagged_cols)
        .withColumn("entered", when(previous_cap.isNull(), cap).otherwise(0))
        .groupBy("day")
        .agg(
            exact_sum("market_cap").alias("total_cap"),
            zeroifnull(F.sum(repriced_cap - previous_cap)).alias("price_effect"),
            zeroifnull(F.sum(cap - repriced_cap)).alias("supply_effect"),
            exact_sum("entered").alias("entered_cap"),
            zeroifnull(exact_sum("previous_cap")).alias("stayed"),
        )
    )
    previous_day_window = global_period_window(unix_date("day")).rangeBetween(-1, -1)
    return (
        daily_totals.withColumn(
            "previous_total_cap", F.max("total_cap").over(previous_day_window)
        )
        .filter(col("previous_total_cap").isNotNull())
        .withColumn("exited_cap", col("previous_total_cap") - col("stayed"))
        .select(
            "day",
            "previous_total_cap",
            "price_effect",
            "supply_effect",
            "entered_cap",
            "exited_cap",
            "total_cap",
        )
    )
