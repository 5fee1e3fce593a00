"""Check how completely each day's fetches cover the market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    when,
)

from marketlayers.functions.frames import unbounded_frame
from marketlayers.functions.times import dates_between
from marketlayers.operators.series import (
    global_period_window,
    coin_day_window,
    get_valid_quotes,
)


def market_coverage(bronze: DataFrame, grace_days: int = 3) -> DataFrame:
    """Count the listed coins per day and how many of them have a valid quote.

    A coin counts as listed from its first quote until `grace_days` after its last, so a missed
    full-market fetch shows up on the day it occurs. Days after the end of the history are excluded.
    Coins with the same quote date and next quote date are aggregated before the date ranges are
    exploded.
    """
    end_date = coalesce(
        date_sub(lead("day").over(coin_day_window()), 1), date_add("day", grace_days)
    )
    date_ranges = (
        get_valid_quotes(bronze)
        .select("id", "day")
        .distinct()
        .select(col("day").alias("quoted_on"), end_date.alias("until"))
        .groupBy("quoted_on", "until")
        .count()
    )
    days_since_quote = datediff("day", "quoted_on")
    last_day = F.max(when(col("quoted_coins") > 0, col("day"))).over(
        unbounded_frame(global_period_window())
    )
    return (
        date_ranges.withColumn("day", explode(dates_between("quoted_on", "until")))
        .groupBy("day")
        .agg(
            F.sum("count").alias("listed_coins"),
            F.sum(when(days_since_quote == 0, col("count")).otherwise(0)).alias(
                "quoted_coins"
            ),
            F.max(days_since_quote).alias("longest_silence_days"),
        )
        .withColumn("last_day", last_day)
        .filter(col("day") <= col("last_day"))
        .drop("last_day")
        .withColumn("coverage", col("quoted_coins") / col("listed_coins"))
    )
