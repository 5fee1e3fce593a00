"""Market-wide daily metrics, based on one close per coin."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    dense_rank,
    explode,
    lag,
    lead,
    least,
    lit,
    product,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from marketlayers.functions.frames import unbounded_frame
from marketlayers.functions.numbers import exact_sum
from marketlayers.functions.times import week_start
from marketlayers.operators.gold import TOP_SIZE
from marketlayers.operators.ranking import (
    market_cap_order,
    max_per_group,
    rank_within_groups,
    top_n,
)
from marketlayers.operators.series import (
    global_period_window,
    coin_day_window,
    get_daily_closes,
    previous_day_value,
    get_valid_quotes,
)
from marketlayers.operators.skew import fits_one_task

# The smallest change that shows as a gain or loss at the dashboard's two-decimal precision.
VISIBLE_CHANGE = 0.005

INDEX_BASE = 1000

# Minimum market cap for each tier; anything lower is classified as small.
TIER_FLOORS = {"large": 10**9, "mid": 10**7}


def _closes_with_market_cap(bronze: DataFrame) -> DataFrame:
    closes = get_daily_closes(bronze, "market_cap")
    return closes.filter(col("market_cap") > 0).select("day", "id", "market_cap")


def _rank_by_day(
    bronze: DataFrame,
    closes: DataFrame,
    order_by: Sequence[Column],
    **running_sums: Column,
) -> DataFrame:
    """Rank `closes` within each day, splitting days across tasks unless `bronze` fits in one."""
    return rank_within_groups(
        closes, order_by, ["day"], running_sums, split=not fits_one_task(bronze)
    )


def breadth(bronze: DataFrame) -> DataFrame:
    """Compute daily market size, gainers, losers and mean, exact median and cap-weighted change."""
    change = col("change_24h")
    cap = col("market_cap")
    closes = get_daily_closes(bronze, "market_cap", "change_24h").select(
        "day", cap, change
    )
    non_null_flag = change.isNotNull().cast("int")
    ranked = _rank_by_day(
        bronze, closes, [change.asc_nulls_last()], known=non_null_flag
    )
    is_median_row = F.abs(2 * col("rank") - col("known_total") - 1) <= 1
    weight = when((cap > 0) & change.isNotNull(), cap.cast("double"))
    return ranked.groupBy("day").agg(
        count("*").alias("coins"),
        exact_sum("market_cap").alias("total_market_cap"),
        count_if(change >= VISIBLE_CHANGE).alias("gainers"),
        count_if(change <= -VISIBLE_CHANGE).alias("losers"),
        avg(change).alias("avg_change"),
        avg(when(is_median_row, change)).alias("median_change"),
        (F.sum(weight * change) / F.sum(weight)).alias("weighted_change"),
    )


def concentration(bronze: DataFrame) -> DataFrame:
    """Compute the daily concentration of market cap in the largest coins."""
    cap, rank = col("market_cap"), col("rank")
    closes = _closes_with_market_cap(bronze)
    ranked = _rank_by_day(
        bronze, closes, market_cap_order("id"), held=cap.cast("decimal(20,0)")
    )
    share = cap / col("held_total").cast("double")
    reaches_99_percent = 100 * col("held") >= 99 * col("held_total")
    return ranked.groupBy("day").agg(
        count("*").alias("coins"),
        F.max(when(rank == 1, col("id"))).alias("leader_id"),
        F.max(share).alias("leader_share"),
        *(F.sum(when(rank <= n, share)).alias(f"top{n}_share") for n in (10, 20)),
        F.sum(share * share).alias("squared_share_sum"),
        F.min(when(reaches_99_percent, rank)).alias("coins_to_99_percent"),
    )


def top_movers(bronze: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top `n` gainers and losers by the feed's 24-hour change."""
    change = col("change_24h")
    movers = get_daily_closes(bronze, "market_cap", "change_24h").filter(change != 0)
    movers_with_side = movers.withColumn(
        "side", when(change > 0, "gainer").otherwise("loser")
    )
    return top_n(
        movers_with_side, n, [F.abs(change).desc(), asc("id")], ["day", "side"]
    ).select("day", "side", "position", "id", change, "close_price", "market_cap")


def rank_changes(bronze: DataFrame) -> DataFrame:
    """Compute each coin's daily market cap rank and the places gained since the previous day."""
    closes = get_daily_closes(bronze, "market_cap").select("day", "id", "market_cap")
    return (
        _rank_by_day(bronze, closes, market_cap_order("id"))
        .select(*closes.columns, col("rank").alias("cap_rank"))
        .withColumn("previous_rank", previous_day_value("cap_rank"))
        .withColumn("places_gained", col("previous_rank") - col("cap_rank"))
    )


def spells_in_top(bronze: DataFrame, n: int = TOP_SIZE) -> DataFrame:
    """Find each coin's streaks of consecutive market days in the top `n` by market cap.

    A day on which no coin has a close does not break a streak.
    """
    top_coins = top_n(
        get_daily_closes(bronze, "market_cap"), n, market_cap_order("id"), ["day"]
    )
    unbounded_window = unbounded_frame(global_period_window())
    numbered = top_coins.withColumns(
        {
            "market_day": dense_rank().over(global_period_window()),
            "latest": F.max("day").over(unbounded_window),
        }
    )
    return (
        numbered.withColumn(
            "spell", col("market_day") - row_number().over(coin_day_window())
        )
        .groupBy("id", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("market_days"),
            F.min("position").alias("best_rank"),
            bool_or(col("day") == col("latest")).alias("is_current"),
        )
        .drop("spell")
    )


def price_index(bronze: DataFrame, n: int = TOP_SIZE) -> DataFrame:
    """Compute a chain-linked, cap-weighted index of the previous market day's `n` largest coins.

    A constituent with no close for the day is treated as unchanged.
    """
    next_close = lead(struct("day", "close_price")).over(coin_day_window())
    closes = get_daily_closes(bronze, "market_cap").withColumn("next", next_close)
    holding = struct(
        "position",
        col("market_cap").cast("double").alias("cap"),
        col("next.day").alias("priced_on"),
        (col("next.close_price") / col("close_price")).alias("ratio"),
    )
    baskets = (
        top_n(closes, n, market_cap_order("id"), ["day"])
        .groupBy("day")
        .agg(
            sort_array(collect_list(when(col("market_cap") > 0, holding))).alias(
                "basket"
            )
        )
    )
    previous_basket = lag("basket").over(global_period_window())
    daily_holdings = baskets.select(
        "day", coalesce(previous_basket, array()).alias("held")
    )

    def is_priced(constituent: Column) -> Column:
        return constituent["priced_on"] == col("day")

    def reprice_cap(constituent: Column) -> Column:
        return constituent["cap"] * when(
            is_priced(constituent), constituent["ratio"]
        ).otherwise(1.0)

    def sum_array(amounts: Column | str) -> Column:
        return aggregate(amounts, lit(0.0), lambda acc, amount: acc + amount)

    growth = try_divide(
        sum_array(transform("held", reprice_cap)), sum_array("held.cap")
    )
    return daily_holdings.select(
        "day",
        size("held").alias("members"),
        size(F.filter("held", is_priced)).alias("priced_members"),
        coalesce(growth, lit(1.0)).alias("growth"),
    ).withColumn(
        "index_level", INDEX_BASE * product("growth").over(global_period_window())
    )


def capped_weights(bronze: DataFrame, limit: float = 0.1) -> DataFrame:
    """Compute daily market cap weights, redistributing any excess over `limit` to the other coins.

    Redistribution converges to one scale factor per day for all uncapped coins, so no iteration is
    needed. With the j largest coins capped, the candidate factor is (1 - j * limit) / (remaining
    market cap), and the actual factor is the maximum over j. Days with too few coins to satisfy
    the limit fall back to equal weights.
    """
    max_capped_coins = math.ceil(1 / limit)
    closes = _closes_with_market_cap(bronze)
    daily_totals = closes.groupBy("day").agg(
        count("*").alias("coins"), exact_sum("market_cap").alias("total")
    )
    top_coins = top_n(
        closes, max_capped_coins, market_cap_order("id"), ["day"]
    ).withColumn(
        "held",
        exact_sum("market_cap").over(Window.partitionBy("day").orderBy("position")),
    )
    remaining_cap = (col("total") - col("held") + col("market_cap")).cast("double")
    scale_factors = (
        top_coins.join(daily_totals, "day")
        .groupBy("day", "coins", "total")
        .agg(F.max((1 - (col("position") - 1) * limit) / remaining_cap).alias("scale"))
    )
    weight = when(col("coins") * limit <= 1, 1 / col("coins")).otherwise(
        least(lit(limit), col("scale") * col("market_cap"))
    )
    raw_weight = col("market_cap") / col("total").cast("double")
    # Safe to broadcast: there is only one row per day.
    return closes.join(broadcast(scale_factors), "day").select(
        "day", "id", raw_weight.alias("raw_weight"), weight.alias("weight")
    )


def tier_transitions(bronze: DataFrame) -> DataFrame:
    """Count weekly coin transitions between market cap tiers, including to and from 'absent'."""
    weekly_closes = max_per_group(
        get_valid_quotes(bronze),
        ["id", week_start("day").alias("week")],
        ["observed_at", "price", "market_cap"],
    )
    tier = coalesce(
        *(
            when(col("market_cap") >= min_cap, name)
            for name, min_cap in TIER_FLOORS.items()
        ),
        lit("small"),
    )

    def get_tier(weeks_ago: int) -> Column:
        return coalesce(F.max(when(col("weeks_ago") == weeks_ago, tier)), lit("absent"))

    # Each close provides both its own week's `to_tier` and the next week's `from_tier`.
    transitions = (
        weekly_closes.withColumn("weeks_ago", explode(lit([0, 1])))
        .groupBy("id", date_add("week", 7 * col("weeks_ago")).alias("week_start"))
        .agg(get_tier(1).alias("from_tier"), get_tier(0).alias("to_tier"))
        .groupBy("week_start", "from_tier", "to_tier")
        .agg(count("*").alias("coins"))
    )
    week = col("week_start")
    unbounded_window = unbounded_frame(global_period_window(week))
    is_interior_week = (week > F.min(week).over(unbounded_window)) & (
        week < F.max(week).over(unbounded_window)
    )
    return (
        transitions.withColumn("inside", is_interior_week)
        .filter("inside")
        .drop("inside")
    )
