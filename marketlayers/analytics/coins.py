"""Coin identity and lifecycle: label history, entity resolution and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    struct,
    try_element_at,
    unix_date,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from marketlayers.functions.frames import unbounded_frame
from marketlayers.functions.times import ingested_at, week_start
from marketlayers.operators.graph import connected_components
from marketlayers.operators.ranking import market_cap_order, top_n
from marketlayers.operators.runs import find_runs
from marketlayers.operators.series import global_period_window, get_valid_quotes
from marketlayers.operators.skew import join_totals
from marketlayers.operators.timeline import Timeline
from marketlayers.runtime import staged
from marketlayers.sources.lake import Lake
from marketlayers.sources.table import Table, by_coin

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def symbol_collisions(bronze: DataFrame) -> DataFrame:
    """Find tickers shared by multiple coins on the same day, with the top two by market cap."""
    group_keys = ["day", "symbol"]
    coin_caps = (
        get_valid_quotes(bronze)
        .filter(col("symbol").isNotNull())
        .groupBy("day", upper("symbol").alias("symbol"), "id")
        .agg(F.max("market_cap").alias("market_cap"))
    )
    coin_counts = coin_caps.groupBy(*group_keys).agg(count("market_cap").alias("coins"))
    top_coins = (
        top_n(coin_caps, 2, market_cap_order("id"), group_keys)
        .groupBy(*group_keys)
        .agg(
            *(
                agg_fn(col_name, "position").alias(f"{prefix}_{col_name}")
                for prefix, agg_fn in (("leader", min_by), ("runner_up", max_by))
                for col_name in ("id", "market_cap")
            )
        )
    )
    return coin_counts.filter(col("coins") > 1).join(top_coins, group_keys)


def build_label_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each coin's ticker and name, regardless of quote validity."""
    label = struct(upper("symbol").alias("symbol"), "name")
    observations = bronze.dropna(subset=["id", "symbol", "name"]).withColumn(
        "observed_at", ingested_at()
    )
    return find_runs(
        Timeline.of(observations, "id", "observed_at", label=F.min(label)), "label"
    ).select(
        "id",
        col("run").cast("int").alias("version"),
        "label.*",
        col("started_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        "observations",
    )


def write_label_history(bronze: DataFrame, lake: Lake) -> Table:
    """Rebuild the `coin_history` table from all bronze data."""
    history = build_label_history(bronze)
    table = lake.table("coin_history", history.schema, by_coin, ["id", "version"])
    table.rebuild(history)
    return table


def cohort_survival(bronze: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of coins first quoted in the same week."""
    active_counts = (
        get_valid_quotes(bronze)
        .select("id", week_start("day").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("id")))
        .groupBy("cohort_week", "week")
        .count()
    )
    cohorts = active_counts.groupBy("cohort_week").agg(
        map_from_entries(collect_list(struct("week", "count"))).alias("active"),
        F.max("week").alias("last_week"),
    )
    unbounded_window = unbounded_frame(global_period_window("cohort_week"))
    elapsed_weeks = (
        datediff(F.max("last_week").over(unbounded_window), "cohort_week") / 7
    ).cast("int")

    def get_active_count(weeks_since: Column) -> Column:
        week = date_add("cohort_week", 7 * weeks_since)
        return coalesce(try_element_at("active", week), lit(0))

    return (
        cohorts.withColumn("weeks", elapsed_weeks)
        .withColumn("weeks_since", explode(sequence(lit(0), "weeks")))
        .select(
            "cohort_week",
            "weeks_since",
            get_active_count(lit(0)).alias("cohort_coins"),
            get_active_count(col("weeks_since")).alias("active_coins"),
        )
        .withColumn("active_share", col("active_coins") / col("cohort_coins"))
    )


def estimate_distinct_coins(bronze: DataFrame) -> DataFrame:
    """Estimate distinct coin counts per day, over the trailing 7 and 30 days, and to date.

    Daily HyperLogLog sketches are built in a single pass and merged for the longer periods.
    """
    # Hash the ids first because the sketch ignores empty strings.
    daily_sketches = (
        get_valid_quotes(bronze)
        .groupBy("day")
        .agg(
            count("*").alias("quotes"),
            hll_sketch_agg(xxhash64("id"), SKETCH_BITS).alias("sketch"),
        )
    )
    window_starts = {
        "day": 0,
        "7d": -6,
        "30d": -29,
        "to_date": Window.unboundedPreceding,
    }

    def estimate_count(start: int) -> Column:
        window = global_period_window(unix_date("day")).rangeBetween(start, 0)
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return daily_sketches.select(
        "day",
        "quotes",
        *(
            estimate_count(start).alias(f"coins_{name}")
            for name, start in window_starts.items()
        ),
    )


def build_identity_groups(bronze: DataFrame) -> DataFrame:
    """Group ids that are transitively linked by a shared logo or (ticker, name) pair.

    Ids that share a match key are linked to the minimum id for that key, avoiding pairwise edges.
    """
    coin_attributes = bronze.filter(col("id").isNotNull()).select(
        "id", "image", "symbol", "name"
    )
    labels = staged(coin_attributes.distinct(), "labels")
    logo_key = when(col("image").startswith("https://"), array("image"))
    label_key = when(
        (col("symbol") != "") & (col("name") != ""),
        array(upper("symbol"), upper("name")),
    )
    match_keys = labels.select(
        "id", explode(array_compact(array(logo_key, label_key))).alias("mark")
    )
    shared_keys = (
        match_keys.groupBy("mark")
        .agg(F.min("id").alias("id_b"), count("*").alias("uses"))
        .filter(col("uses") > 1)
    )
    edges = join_totals(match_keys, shared_keys, ["mark"]).select(
        col("id").alias("id_a"), "id_b"
    )

    components = connected_components(edges).toDF("id", "group_id")
    members = (
        labels.select("id")
        .distinct()
        .join(components, "id", "left")
        .withColumn("group_id", coalesce("group_id", "id"))
    )
    return join_totals(
        members, components.groupBy("group_id").count(), ["group_id"], "left"
    ).select("id", "group_id", (zeroifnull("count") + 1).alias("group_size"))
