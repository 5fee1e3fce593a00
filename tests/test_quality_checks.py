"""Test data quality checks on small synthetic boundary cases with hand-computed results."""

from __future__ import annotations

import math
from functools import partial

import pytest

from marketlayers.quality import (
    completeness,
    deliveries,
    feed,
    fetches,
    listing,
    prices,
)
from marketlayers.schema import (
    CHANGE_24H,
    DELIVERY_SCHEMA,
    RESPONSE_SCHEMA,
    STORED_OBJECT_SCHEMA,
)
from marketlayers.sources.inputs import BRONZE_QUOTES
from marketlayers.sources.table import format_day_partition
from tests.building import (
    naive_datetime,
    coin,
    day,
    make_delivery,
    frame,
    utc_datetime,
    make_quote,
    make_response,
    make_quote_series,
    format_ingestion_timestamp,
)
from tests.comparing import assert_rows_equal

MONDAY, TUESDAY, WEDNESDAY = (format_day_partition(day(offset)) for offset in range(3))


@pytest.fixture
def bronze(spark):
    return partial(frame, spark)


@pytest.fixture
def store(spark):
    def build_listing(hours_by_key):
        rows = (
            {
                "object_id": n,
                "object_key": key,
                "last_modified": utc_datetime(hours),
                "size_bytes": 10,
            }
            for n, (key, hours) in enumerate(hours_by_key.items())
        )
        return frame(spark, rows, STORED_OBJECT_SCHEMA)

    return build_listing


def test_coverage_detects_missing_coins_on_last_day(bronze):
    rows = [
        *make_quote_series("polled", [1.0] * 2),
        *(make_quote(0, coin_id) for coin_id in "abc"),
    ]
    result = completeness.market_coverage(bronze(rows))
    assert_rows_equal(result, [(day(0), 4, 4, 0, 1.0), (day(1), 4, 1, 1, 0.25)])


def test_coverage_expects_coin_for_three_days_after_last_quote(bronze):
    result = completeness.market_coverage(
        bronze([*make_quote_series("a", [1.0] * 5), make_quote(0, "gone")])
    )
    expected = [
        (day(n), coverage) for n, coverage in enumerate([1.0, 0.5, 0.5, 0.5, 1.0])
    ]
    assert_rows_equal(result.select("day", "coverage"), expected)


def test_outage_ends_at_first_timestamp_with_any_successful_response(spark):
    statuses = [(0, 200), (1, 500), (2, None), (3, 500), (3, 200), (4, 429)]
    rows = (
        make_response(n, hour, [coin("a")], status)
        for n, (hour, status) in enumerate(statuses)
    )
    assert_rows_equal(
        fetches.find_feed_outages(frame(spark, rows, RESPONSE_SCHEMA)).drop("host"),
        [
            (naive_datetime(1), naive_datetime(2), naive_datetime(3), 2),
            (naive_datetime(4), naive_datetime(4), None, 1),
        ],
    )


def test_missing_coins_are_counted_only_in_successful_responses(spark):
    request_fields = {"request_url": "https://feed.example.invalid/markets?ids=a%2Cb,c"}
    responses = [("a", 200), ("ab", 200), ("c", 500)]
    rows = [
        make_response(n, n, list(map(coin, coin_ids)), status) | request_fields
        for n, (coin_ids, status) in enumerate(responses)
    ]
    assert_rows_equal(
        fetches.find_missing_coins(frame(spark, rows * 2, RESPONSE_SCHEMA)),
        [
            ("b", 2, 1, naive_datetime(1), naive_datetime(0), False),
            ("c", 2, 2, None, naive_datetime(1), True),
        ],
    )


def test_late_quote_effects_use_only_latest_delivery(spark, bronze):
    revisions = [("new", 2.0), ("a", None), ("a", 2.0), ("b", None), ("unusable", 0.0)]
    late_deliveries = (
        make_delivery(n, 2 + n, make_quote(1, coin_id, price))
        for n, (coin_id, price) in enumerate(revisions)
    )
    existing_df = bronze(
        [
            make_quote(1, "a"),
            make_quote(1, "a"),
            make_quote(1, "b"),
            make_quote(1, "new", None),
        ]
    )
    result = deliveries.late_quote_effects(
        frame(spark, late_deliveries, DELIVERY_SCHEMA), existing_df
    )
    assert_rows_equal(result, [(day(0), 1, 1, 1, 1, 5 * 3600.0)])


def test_publication_delay_uses_gold_uploaded_after_bronze_file(store):
    bronze_files = {f"bronze/{MONDAY}/{hour}.parquet": hour for hour in (0, 1, 2)}
    gold_files = {
        f"gold/{MONDAY}/top20/a.parquet": 2,
        f"gold/{MONDAY}/market_stats/a.parquet": 9,
    }
    assert_rows_equal(
        listing.compute_publication_delays(store(bronze_files | gold_files)),
        [(day(0), 3, 1, 5400.0, 7200.0)],
    )


def test_rounding_to_cents_distorts_only_small_prices(bronze):
    rows = [
        *make_quote_series("a", [0.004, 0.005, 0.01]),
        make_quote(0, "b", 4.004),
        make_quote(0, "c", 3.004),
    ]
    expected = [("A", 3, 2, 1, 1.0, 0.004), ("C", 1, 1, 0, 0.004 / 3.004, 3.004)]
    assert_rows_equal(prices.find_rounding_errors(bronze(rows)), expected)


def test_profile_counts_nan_as_missing_and_distinguishes_large_integers(bronze):
    rows = [
        make_quote(0, "é", math.nan, 2**53),
        make_quote(0, None, -1.0, 2**53 + 1),
        make_quote(0, "ab", 2.0, None),
    ]
    profile = feed.profile_columns(bronze(rows)).drop("day", "row_count")
    assert_rows_equal(
        profile.filter("column_name IN ('id', 'current_price', 'market_cap')"),
        [
            ("id", 1, 2, None, None, 2),
            ("current_price", 1, 2, -1.0, 2.0, None),
            ("market_cap", 1, 2, 2.0**53, 2.0**53, None),
        ],
    )


def test_exact_duplicate_quotes_count_as_one_variant(bronze):
    rows = [
        *[make_quote(0, "a"), make_quote(0, None)] * 2,
        make_quote(0, "a", math.nan),
        make_quote(1, "a"),
    ]
    assert_rows_equal(
        feed.find_duplicate_coins(bronze(rows)),
        [(format_ingestion_timestamp(0), "a", 3, 2, 1.0, 1.0)],
    )


def test_collection_gap_must_exceed_one_hour(bronze):
    rows = [
        make_quote(0, "a"),
        make_quote(1, "a"),
        make_quote(1, None, None),
        make_quote(utc_datetime(2, 1), "a"),
    ]
    assert_rows_equal(
        feed.find_collection_gaps(bronze(rows)),
        [(naive_datetime(1), naive_datetime(2, 1), 3600.000001, 2, 1)],
    )


def test_lexicographically_last_gold_key_is_stale_only_if_another_file_is_newer(store):
    files = {(MONDAY, "a"): 2, (MONDAY, "z"): 1, (TUESDAY, "a"): 30, (TUESDAY, "z"): 30}
    hours_by_key = {
        f"gold/{partition}/top20/{name}.parquet": hour
        for (partition, name), hour in files.items()
    }
    result = listing.compare_latest_gold_files(
        store(hours_by_key | {f"gold/{WEDNESDAY}/top20/z.parquet.crc": 50})
    )
    actual = result.select("day", "files", "is_stale", "is_current")
    assert_rows_equal(actual, [(day(0), 2, True, False), (day(1), 2, False, True)])


def test_reports_first_missing_layer_per_day(store):
    complete_day_prefixes = [
        f"bronze/{MONDAY}",
        f"silver/{MONDAY}",
        f"gold/{MONDAY}/top20",
        f"gold/{MONDAY}/market_stats",
    ]
    prefixes = [
        *complete_day_prefixes,
        f"bronze/{WEDNESDAY}",
        f"gold/{WEDNESDAY}/top20",
    ]
    result = listing.find_missing_layer_days(
        store({f"{prefix}/a.parquet": 0 for prefix in prefixes})
    )
    actual = result.select("day", "total_bytes", "first_missing")
    assert_rows_equal(
        actual, [(day(0), 40, None), (day(1), 0, "bronze"), (day(2), 20, "silver")]
    )


def test_reconcile_bronze_flags_unlisted_empty_and_wrong_partition_files(spark, store):
    listing_df = store(
        {
            f"bronze/{TUESDAY}/{name}": 30
            for name in ("0.parquet", "1.parquet", "2.parquet", "x")
        }
    )
    timestamps = {0: utc_datetime(24), 1: utc_datetime(24, -1), 9: utc_datetime(24)}
    quotes_df = frame(
        spark,
        (make_quote(ts, "a", object_id=n) for n, ts in timestamps.items()),
        BRONZE_QUOTES.columns,
    )
    result = listing.reconcile_bronze(quotes_df, listing_df).select(
        "object_id", "problem", "row_count"
    )
    assert_rows_equal(
        result, [(1, "misfiled", 1), (2, "no_rows", 0), (9, "unlisted", 1)]
    )


def test_stale_price_run_requires_at_least_three_quotes_and_two_days(bronze):
    rows = [
        *make_quote_series("frozen", [2.0] * 3 + [3.0]),
        *make_quote_series("few", [2.0] * 2, 99),
    ]
    rows += [
        *make_quote_series("short", [2.0] * 2),
        make_quote(utc_datetime(48, -1), "short", 2.0),
    ]
    assert_rows_equal(
        prices.find_stale_price_runs(bronze(rows)),
        [("frozen", naive_datetime(0), naive_datetime(48), 2.0, 3, False)],
    )


def test_spike_must_differ_from_both_neighbours_by_more_than_2x(bronze):
    result = prices.find_isolated_spikes(
        bronze(make_quote_series("a", [1.0, 2.0, 1.0, 2.1, 1.0, 0.4, 9.0], 1))
    )
    assert_rows_equal(result.select("direction", "price"), [("up", 2.1), ("down", 0.4)])


def test_change_audit_picks_earlier_baseline_on_tie_at_one_hour_tolerance(bronze):
    rows = [
        make_quote(0, "a", 1.0),
        make_quote(2, "a", 4.0),
        make_quote(1, "b", 1.0),
        make_quote(utc_datetime(2, 1), "c"),
    ]
    rows += [
        make_quote(25, coin_id, 1.5, **{CHANGE_24H: reported_change})
        for coin_id, reported_change in zip("abc", (51.0, 51.1, 0.0))
    ]
    result = prices.reported_change_audit(bronze(rows)).drop(
        "observed_at", "reported_change"
    )
    assert_rows_equal(
        result,
        [("a", naive_datetime(0), 50.0, False), ("b", naive_datetime(1), 50.0, True)],
    )


def test_market_cap_tolerance_includes_exactly_five_percent(bronze):
    rows = [
        make_quote(n, "a", cap=cap, circulating_supply=100.0)
        for n, cap in enumerate((94, 106, 95, 105))
    ]
    result = prices.market_cap_consistency(
        bronze([*rows, make_quote(9, "a", circulating_supply=0.0)])
    )
    assert_rows_equal(result, [("a", 4, 2, 0.94, 1.06, naive_datetime(1))])
