"""Test the bronze, silver and gold layers and dashboard views against hand-calculated results."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, lit

from marketlayers.operators import views
from marketlayers.operators.bronze import (
    add_date_partitions,
    build_bronze,
    get_market_page,
)
from marketlayers.operators.gold import build_gold, compute_snapshot_stats
from marketlayers.operators.silver import (
    build_silver,
    get_dropped_quotes,
    layer_row_counts,
)
from marketlayers.schema import (
    CHANGE_7D,
    CHANGE_24H,
    PAYLOAD_SCHEMA,
    SNAPSHOT_COL,
    STRING,
    MissingColumnsError,
    build_schema,
)
from tests import odd_market
from tests.building import coin, frame, utc_datetime, make_quote
from tests.comparing import assert_rows_equal, assert_tables_equal, collect_rows

# Synthetic quotes with all-string columns. Each row exercises one cleaning rule.
EDGE_CASE_COLUMNS = [*PAYLOAD_SCHEMA.names[:7], "last_updated"]
EDGE_CASE_ROWS = [
    ("a", "btc", "A", "100.005", "900", "12.7", "1.005", "2026-03-30T02:55:01.123Z"),
    ("b", "nop", "B", None, "800", "1", "1", None),
    ("c", "noc", "C", "5", None, "1", "1", None),
    ("d", "zero", "D", "0", "700", "1", "1", None),
    ("e", "neg", "E", "-1", "600", "1", "1", None),
    ("f", "badp", "F", "abc", "500", "1", "1", None),
    ("g", "badc", "G", "2", "abc", "1", "-0.125", None),
    ("h", "tie", "H", "3", "400", None, "0.004", "junk"),
    ("i", "Tie", "I", "4", "400", "1e3", None, "2026-03-30T04:55:01+02:00"),
    (None, "dust", "J", "0.00001", "0", "1", "-0.003", None),
    ("k", "nan", "K", "NaN", "300", "1", "1", None),
]


@pytest.fixture(scope="module")
def edge_bronze(spark):
    rows = (dict(zip(EDGE_CASE_COLUMNS, row)) for row in EDGE_CASE_ROWS)
    return frame(spark, rows, build_schema(**dict.fromkeys(EDGE_CASE_COLUMNS, STRING)))


def build_top_coins(spark, rows):
    return build_gold(build_silver(frame(spark, rows))).top


def test_typical_snapshot_from_bronze_to_dashboard(spark):
    # Ticker, price, market cap and 24-hour change of the five largest coins on one day.
    market_data = [
        ("btc", 67096.0, 1342837377877, 0.54022),
        ("eth", 2031.33, 245227521365, 1.19707),
        ("usdt", 0.999179, 184062727906, -0.00311),
        ("bnb", 616.82, 84200829263, 0.62359),
        ("xrp", 1.35, 82742430683, 0.92052),
    ]
    rows = [
        make_quote(0, *fields, **{CHANGE_24H: change})
        for *fields, change in reversed(market_data)
    ]
    top_df, stats_df = build_gold(build_silver(frame(spark, rows)))

    assert_rows_equal(stats_df, [(5, 1939070887094, 0.655658, 67096.0, 0.999179)])
    assert_rows_equal(
        views.headline_metrics(top_df), [("$67,096.00", "$2,031.33", "4 / 5", "0.66%")]
    )
    display_df = views.display_table(top_df)
    assert display_df.columns == [
        "Name",
        "Symbol",
        "Price (USD)",
        "Market Cap",
        "24h Change %",
    ]
    assert collect_rows(display_df)[2] == (
        "Usdt",
        "USDT",
        "$1.0000",
        "$184,062,727,906",
        "0.00%",
    )


def test_bronze_selects_only_known_columns_present_in_input(spark):
    raw_df = (
        frame(spark, [coin("a")], PAYLOAD_SCHEMA)
        .drop(CHANGE_7D)
        .withColumn("venues", array(lit(1)))
    )
    bronze_df = add_date_partitions(
        build_bronze(raw_df, utc_datetime(2.5)), utc_datetime(2.5)
    )

    assert CHANGE_7D not in bronze_df.columns and "venues" not in bronze_df.columns
    assert collect_rows(
        bronze_df, SNAPSHOT_COL, "year", "month", "day", "snapshot_id"
    ) == [("2025-10-06T02:30:00", "2025", "10", "06", "20251006T023000")]


def test_silver_cleans_and_casts_string_columns(edge_bronze):
    silver_df = build_silver(edge_bronze, utc_datetime())
    assert collect_rows(
        silver_df, "symbol", "market_cap", "total_volume", "last_updated"
    ) == [
        ("BTC", 900, 12, datetime(2026, 3, 30, 2, 55, 1, 123_000)),
        ("BADC", None, 1, None),
        ("TIE", 400, None, None),
        ("TIE", 400, 1000, datetime(2026, 3, 30, 2, 55, 1)),
        ("DUST", 0, 1, None),
    ]
    assert set(collect_rows(silver_df, "silver_processed_at")) == {
        ("2025-10-06T00:00:00+00:00",)
    }


def test_dropped_and_valid_row_counts_reconcile(edge_bronze):
    assert collect_rows(layer_row_counts(edge_bronze)) == [(11, 2, 4, 5)]
    assert dict(collect_rows(get_dropped_quotes(edge_bronze), "id", "reason")) == {
        "b": "missing_price",
        "c": "missing_market_cap",
        **dict.fromkeys("defk", "price_not_positive"),
    }


def test_gold_ranks_nulls_last_and_rounds_halves_away_from_zero(edge_bronze):
    top_df, stats_df = build_gold(build_silver(edge_bronze))

    assert collect_rows(
        top_df.orderBy("position"), "name", "current_price", CHANGE_24H
    ) == [
        ("A", 100.01, 1.01),
        ("H", 3.0, 0.0),
        ("I", 4.0, None),
        ("J", 0.0, 0.0),
        ("G", 2.0, -0.13),
    ]
    assert_rows_equal(stats_df, [(4, 1700, 0.22025, 100.005, 0.00001)])
    assert_tables_equal(compute_snapshot_stats(edge_bronze), stats_df)
    assert collect_rows(views.price_by_symbol(top_df, ["TIE", "tie"])) == [("TIE", 3.0)]
    assert collect_rows(views.headline_metrics(top_df)) == [
        ("$100.01", None, "1 / 5", "0.22%")
    ]


def test_gold_handles_empty_input(edge_bronze):
    top_df, stats_df = build_gold(build_silver(edge_bronze.limit(0)))

    assert top_df.isEmpty()
    assert collect_rows(stats_df) == [(0, None, None, None, None)]
    assert collect_rows(views.headline_metrics(top_df)) == [(None, None, "0 / 0", None)]


def test_grouped_gold_matches_per_snapshot_gold_regardless_of_partitioning(spark):
    timestamps = sorted({row[SNAPSHOT_COL] for row in odd_market.bronze_quotes()})[:3]
    silver_df = build_silver(frame(spark, odd_market.bronze_quotes()))
    grouped_gold = build_gold(silver_df.repartition(7), by=[SNAPSHOT_COL])

    for snapshot_filter in (col(SNAPSHOT_COL) == ts for ts in timestamps):
        for grouped_df, expected_df in zip(
            grouped_gold, build_gold(silver_df.filter(snapshot_filter))
        ):
            assert_tables_equal(
                grouped_df.filter(snapshot_filter).drop(SNAPSHOT_COL), expected_df
            )


def test_total_market_cap_overflows_only_if_final_sum_exceeds_int64(spark):
    max_long = 2**63 - 1
    rows = [make_quote(hour, "a", cap=max_long) for hour in (0, 0, 1, 1)] + [
        make_quote(1, "b", cap=-max_long)
    ]
    stats_df = compute_snapshot_stats(frame(spark, rows), [SNAPSHOT_COL])
    assert_rows_equal(
        stats_df.select("total_coins", "total_market_cap"), [(2, None), (3, max_long)]
    )


@pytest.mark.parametrize(
    ("changes", "shown"),
    [
        ([0.01, 0.02], "0.02%"),
        ([0.02, 0.03], "0.02%"),
        ([-0.01, 0.0, 0.0], "-0.00%"),
        ([0.1, 0.2, -0.3], "0.00%"),
        ([1500.0, 1500.01], "1500.00%"),
    ],
)
def test_headline_mean_is_exact_and_preserves_sign(spark, changes, shown):
    top_df = build_top_coins(
        spark, [make_quote(0, "a", **{CHANGE_24H: change}) for change in changes]
    )
    assert views.headline_metrics(top_df).first().avg_change == shown


@pytest.mark.parametrize(("per_page", "page"), [(100, 1), (7, 3), (500, 3), (100, 13)])
def test_market_listing_pagination(spark, per_page, page):
    listing_df = frame(
        spark, [make_quote(0, f"c{cap}", cap=cap) for cap in range(1200)]
    )
    expected = list(enumerate(reversed(range(1200)), 1))[
        (page - 1) * per_page : page * per_page
    ]
    assert_rows_equal(
        get_market_page(listing_df, per_page, page).select("position", "market_cap"),
        expected,
    )


def test_page_zero_is_rejected(edge_bronze):
    with pytest.raises(ValueError):
        get_market_page(edge_bronze, page=0)


def test_missing_column_error_includes_column_name(edge_bronze):
    with pytest.raises(MissingColumnsError, match="silver .* total_volume"):
        build_silver(edge_bronze.drop("total_volume"))
    with pytest.raises(MissingColumnsError, match="gold .* name"):
        build_gold(build_silver(edge_bronze.drop("name")))
