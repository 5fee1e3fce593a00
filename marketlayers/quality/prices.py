"""Checks for values that pass cleaning but are inconsistent with their history or each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, struct, try_divide, when

from marketlayers.functions.numbers import percent_change
from marketlayers.functions.times import DAY, HOUR, micros_between, add_micros
from marketlayers.operators.gold import round_measures, top_by_market_cap
from marketlayers.operators.runs import find_runs
from marketlayers.operators.series import build_price_timeline, get_valid_quotes
from marketlayers.operators.silver import build_silver
from marketlayers.operators.timeline import Timeline, next_value, previous_value
from marketlayers.schema import SNAPSHOT_COL


def find_stale_price_runs(
    bronze: DataFrame, min_hours: int = 48, min_observations: int = 3
) -> DataFrame:
    """Find runs of consecutive quotes in which a coin's price did not change."""
    return (
        find_runs(build_price_timeline(get_valid_quotes(bronze)), "price")
        .filter(col("observations") >= min_observations)
        .filter(micros_between("started_at", "ended_at") >= min_hours * HOUR)
        .withColumn("is_ongoing", col("next_at").isNull())
        .select("id", "started_at", "ended_at", "price", "observations", "is_ongoing")
    )


def find_isolated_spikes(bronze: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find prices more than `factor` times above, or below, both the previous and next price."""
    price = col("price")
    previous_price = col("previous_price")
    next_price = col("next_price")
    is_spike_up = (price > previous_price * factor) & (price > next_price * factor)
    is_spike_down = (price < previous_price / factor) & (price < next_price / factor)
    direction = when(is_spike_up, "up").otherwise("down").alias("direction")
    return (
        build_price_timeline(get_valid_quotes(bronze))
        .scan(previous_price=previous_value(price), next_price=next_value(price))
        .rows()
        .filter(is_spike_up | is_spike_down)
        .select("id", "observed_at", direction, price, previous_price, next_price)
    )


def reported_change_audit(bronze: DataFrame, max_difference: float = 1.0) -> DataFrame:
    """Compare the feed's 24-hour change with one computed from the price stored a day earlier.

    The baseline is the coin's quote nearest to 24 hours earlier, within a one-hour tolerance. Ties
    go to the earlier quote.
    """
    max_quote = F.max(struct("price", "change_24h"))
    price = col("kept.price")
    reported_change = col("kept.change_24h")
    is_original = col("is_original")
    original_quote = when(is_original, struct("observed_at", price.alias("price")))

    # A copy of each quote is shifted back one day, placing it between its two candidate baselines.
    gap_before = micros_between("earlier.observed_at", "observed_at")
    gap_after = micros_between("observed_at", "later.observed_at")
    min_gap = least(gap_before, gap_after)
    baseline = when(gap_before == min_gap, col("earlier")).otherwise(col("later"))
    computed_change = percent_change(price, baseline["price"])
    return (
        Timeline.of(get_valid_quotes(bronze), "id", "observed_at", kept=max_quote)
        .with_copies(-DAY)
        .scan(earlier=previous_value(original_quote), later=next_value(original_quote))
        .rows()
        .filter(~is_original & reported_change.isNotNull() & (min_gap <= HOUR))
        .select(
            "id",
            add_micros("observed_at", DAY).alias("observed_at"),
            baseline["observed_at"].alias("baseline_at"),
            reported_change.alias("reported_change"),
            computed_change.alias("computed_change"),
            (F.abs(reported_change - computed_change) > max_difference).alias(
                "disagrees"
            ),
        )
    )


def market_cap_consistency(
    bronze: DataFrame, min_ratio: float = 0.95, max_ratio: float = 1.05
) -> DataFrame:
    """Count each coin's quotes where market cap / (price * supply) is outside the given bounds."""
    ratio = try_divide(col("market_cap"), col("price") * col("circulating_supply"))
    is_mismatch = ~ratio.between(min_ratio, max_ratio)
    return (
        get_valid_quotes(bronze)
        .filter(col("circulating_supply") > 0)
        .groupBy("id")
        .agg(
            count("*").alias("checked"),
            count_if(is_mismatch).alias("mismatches"),
            F.min(ratio).alias("lowest_ratio"),
            F.max(ratio).alias("highest_ratio"),
            F.max(when(is_mismatch, col("observed_at"))).alias("last_mismatch_at"),
        )
    )


def find_rounding_errors(
    bronze: DataFrame, scale: int = 2, tolerance: float = 0.001
) -> DataFrame:
    """Find tickers whose price rounding error exceeds `tolerance` in any snapshot's top table.

    The error is relative to the unrounded price, so it is 1 when a price rounds to zero.
    """
    top_coins = top_by_market_cap(build_silver(bronze), by=[SNAPSHOT_COL])
    published_price = col("current_price")
    true_price = col("true_price")
    relative_error = F.abs(published_price - true_price) / true_price
    return (
        round_measures(top_coins.withColumn("true_price", published_price), scale)
        .groupBy("symbol")
        .agg(
            count("*").alias("published"),
            count_if(relative_error > tolerance).alias("distorted"),
            count_if(published_price == 0).alias("shown_as_zero"),
            F.max(relative_error).alias("worst_error"),
            F.min(true_price).alias("lowest_price"),
        )
        .filter(col("distorted") > 0)
    )
