"""Per-coin price and volume time series."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    stddev_samp,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from marketlayers.functions.numbers import sorted_array_median, percent_change
from marketlayers.functions.times import (
    DAY,
    HOUR,
    SECOND,
    dates_between,
    floor_micros,
    utc_date,
    week_start,
)
from marketlayers.operators.keys import prefilter_by_keys
from marketlayers.operators.ranking import max_per_group
from marketlayers.operators.runs import find_runs
from marketlayers.operators.series import (
    coin_day_window,
    get_daily_closes,
    get_daily_volumes,
    log_return,
    get_price_observations,
    build_price_timeline,
    get_valid_quotes,
)
from marketlayers.operators.skew import join_totals
from marketlayers.operators.sliding import trailing_extremes
from marketlayers.operators.timeline import next_value, aggregate_preceding
from marketlayers.runtime import staged

# Coins trade on every day of the year.
TRADING_DAYS = 365

# A coin is pegged if it has at least 10 prices and at least 70% of them are within ON_PEG.
# It is off its peg while the price is outside NEAR_PEG.
ON_PEG = (0.99, 1.01)
NEAR_PEG = (0.98, 1.02)


def ohlc_aggregates(time_col: str, *price_cols: str) -> list[Column]:
    """Build open, high, low and close aggregates from either one or four price columns."""
    open_col, high_col, low_col, close_col = (
        price_cols if len(price_cols) == 4 else price_cols * 4
    )
    return [
        min_by(open_col, time_col).alias("open_price"),
        F.max(high_col).alias("high_price"),
        F.min(low_col).alias("low_price"),
        max_by(close_col, time_col).alias("close_price"),
    ]


def build_candles(bronze: DataFrame) -> DataFrame:
    """Build daily OHLC candles and their weekly and monthly rollups."""
    daily_candles = (
        get_price_observations(bronze)
        .groupBy("id", utc_date("observed_at").alias("day"))
        .agg(*ohlc_aggregates("observed_at", "price"), count("*").alias("observations"))
    )
    periods = {
        "day": col("day"),
        "week": week_start("day"),
        "month": trunc("day", "month"),
    }
    grains = map_from_arrays(lit(list(periods)), array(*periods.values()))
    # Repartition by coin first so that rows are shuffled once, before the explode triples them.
    return (
        daily_candles.repartition("id")
        .select("*", explode(grains).alias("grain", "period_start"))
        .groupBy("id", "grain", "period_start")
        .agg(
            *ohlc_aggregates(
                "day", "open_price", "high_price", "low_price", "close_price"
            ),
            F.sum("observations").alias("observations"),
        )
    )


def period_returns(bronze: DataFrame, periods: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Compute the percent change in closing price over each of `periods`, given in days.

    The change is null if there is no close exactly that many days earlier.
    """

    def compute_return(days: int) -> Column:
        prior_close = F.max("close_price").over(
            coin_day_window().rangeBetween(-days, -days)
        )
        return percent_change(col("close_price"), prior_close)

    return get_daily_closes(bronze).withColumns(
        {f"change_{days}d": compute_return(days) for days in periods}
    )


def rolling_statistics(bronze: DataFrame) -> DataFrame:
    """Compute moving averages over 7 and 30 calendar days and the annualised 30-day volatility."""
    window_7d = coin_day_window().rangeBetween(-6, 0)
    window_30d = coin_day_window().rangeBetween(-29, 0)
    volatility = stddev_samp("log_return").over(window_30d) * math.sqrt(TRADING_DAYS)
    return (
        get_daily_closes(bronze)
        .withColumn("log_return", log_return())
        .select(
            "id",
            "day",
            "close_price",
            avg("close_price").over(window_7d).alias("average_7d"),
            avg("close_price").over(window_30d).alias("average_30d"),
            count("log_return").over(window_30d).cast("int").alias("returns_30d"),
            volatility.alias("volatility_30d"),
        )
    )


def compute_trailing_range(bronze: DataFrame, hours: int = 24) -> DataFrame:
    """Compute the high and low over the trailing `hours` per observation, and flag record highs."""
    prior_high = aggregate_preceding(F.max, col("price"))
    prices = build_price_timeline(get_valid_quotes(bronze)).scan(
        earlier_high=prior_high
    )
    return trailing_extremes(prices, "price", hours * HOUR).select(
        "id",
        "observed_at",
        "price",
        col("high").alias(f"high_{hours}h"),
        col("low").alias(f"low_{hours}h"),
        col("rows").alias(f"observations_{hours}h"),
        coalesce(col("price") > col("earlier_high"), lit(True)).alias("is_record_high"),
    )


def filled_daily_prices(bronze: DataFrame) -> DataFrame:
    """Forward-fill missing days between each coin's first and last close."""
    fill_end_date = coalesce(date_sub(lead("day").over(coin_day_window()), 1), "day")
    return (
        get_daily_closes(bronze, "market_cap")
        .withColumns({"closed_on": col("day"), "until": fill_end_date})
        .withColumn("day", explode(dates_between("closed_on", "until")))
        .withColumn("days_stale", datediff("day", "closed_on"))
        .drop("closed_on", "until")
    )


def time_weighted_daily_price(bronze: DataFrame) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), which is not biased by polling bursts.

    A price is valid until the next observation, for up to 24 hours, so it spans at most two days.
    """
    price_intervals = (
        build_price_timeline(get_valid_quotes(bronze))
        .scan(until=next_value(col("observed_at")))
        .rows()
        .filter(col("until").isNotNull())
    )
    start = unix_micros("observed_at")
    end = least(unix_micros("until"), start + DAY)
    next_midnight = floor_micros("observed_at", DAY) + DAY
    durations_by_day = array(least(end, next_midnight) - start, end - next_midnight)
    return (
        price_intervals.select(
            "*", posexplode(durations_by_day).alias("days_later", "micros")
        )
        .filter(col("micros") > 0)
        .groupBy("id", date_add(utc_date("observed_at"), "days_later").alias("day"))
        .agg(
            (F.sum(col("price") * col("micros")) / F.sum("micros")).alias(
                "average_price"
            ),
            (F.sum("micros") / SECOND).alias("covered_seconds"),
        )
    )


def max_drawdown(bronze: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown and when it recovered, taking the earliest on ties.

    Observations are grouped by the last preceding time the price was at its running peak. Each
    group holds one drawdown followed by its recovery observation, so a single pass finds both.
    """
    price = col("price")
    observed_at = col("observed_at")
    negated_timestamp = (-unix_micros(observed_at)).alias("earliness")
    is_below_peak = price < col("peak.price")
    trough = struct(
        (1 - price / col("peak.price")).alias("drawdown"),
        negated_timestamp,
        timestamp_micros(-col("peak.earliness")).alias("peak_at"),
        col("peak.price").alias("peak_price"),
        observed_at.alias("trough_at"),
        price.alias("trough_price"),
    )

    def select_max_drawdown(df: DataFrame) -> DataFrame:
        drawdowns = df.groupBy("id", col("last_at_peak.observed_at").alias("fall")).agg(
            F.max(when(is_below_peak, trough)).alias("trough"),
            F.max(when(~is_below_peak, observed_at)).alias("ended"),
        )
        return max_per_group(drawdowns, ["id"], ["trough", "ended"])

    peaks = build_price_timeline(get_valid_quotes(bronze)).scan(
        peak=aggregate_preceding(F.max, struct(price, negated_timestamp)),
        last_at_peak=aggregate_preceding(F.max, struct(price, observed_at)),
    )
    return peaks.per_key(select_max_drawdown).select(
        "id",
        coalesce("trough.drawdown", lit(0.0)).alias("max_drawdown"),
        *(
            f"trough.{name}"
            for name in ("peak_at", "peak_price", "trough_at", "trough_price")
        ),
        when(col("trough").isNotNull(), col("ended")).alias("recovered_at"),
    )


def find_volume_surges(
    bronze: DataFrame,
    min_ratio: float = 5.0,
    lookback_days: int = 30,
    min_history_days: int = 10,
) -> DataFrame:
    """Find days when a coin's volume is at least `min_ratio` times its trailing median.

    The median covers the preceding `lookback_days`, excluding the current day.
    """
    volume_history = collect_list("volume").over(
        coin_day_window().rangeBetween(-lookback_days, -1)
    )
    volume = col("volume")
    median_volume = col("usual_volume")
    return (
        get_daily_volumes(bronze)
        .withColumn("history", volume_history)
        # Prefilter on the minimum, which eliminates most days without a sort.
        .filter(
            (size("history") >= min_history_days)
            & (volume >= min_ratio * array_min("history"))
        )
        .withColumn("history", sort_array("history"))
        .withColumn("usual_volume", sorted_array_median(col("history")))
        .withColumn("history_days", size("history"))
        .filter(volume >= min_ratio * median_volume)
        .select(
            "id",
            "day",
            volume,
            median_volume,
            "history_days",
            (volume / median_volume).alias("surge_ratio"),
        )
    )


def find_dollar_peg_breaks(bronze: DataFrame) -> DataFrame:
    """Find depeg episodes for coins that normally trade at one dollar."""
    price = col("price")
    # This filter is pushed down to the scan. Only the few coins ever priced near $1 are shuffled.
    on_peg_quotes = bronze.filter(col("current_price").between(*ON_PEG))
    candidates = prefilter_by_keys(bronze, on_peg_quotes.select("id").distinct())
    observations = staged(get_price_observations(candidates), "peg-observations")
    pegged_coins = (
        observations.groupBy("id")
        .agg(
            count("*").alias("prices"), count_if(price.between(*ON_PEG)).alias("on_peg")
        )
        .filter((col("prices") >= 10) & (10 * col("on_peg") >= 7 * col("prices")))
    )
    peg_timeline = build_price_timeline(observations).with_columns(
        off_peg=~price.between(*NEAR_PEG)
    )
    min_max_aggs = {"lowest_price": (F.min, price), "highest_price": (F.max, price)}
    episodes = find_runs(peg_timeline, "off_peg", **min_max_aggs).filter("off_peg")
    return join_totals(episodes, pegged_coins, ["id"], "left_semi").select(
        "id",
        "started_at",
        col("next_at").alias("recovered_at"),
        "observations",
        *min_max_aggs,
    )
