"""Test reports on synthetic edge-case quotes against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date
from functools import partial

import pytest

from marketlayers.analytics import (
    attribution,
    coins,
    correlation,
    lookups,
    market,
    prices,
    trends,
)
from marketlayers.analytics.splits import adjust_prices_for_splits
from marketlayers.models.regimes import build_daily_market_signals
from marketlayers.operators import views
from marketlayers.schema import CHANGE_24H, PRICE_LOOKUP_SCHEMA, SUMMARY_SCHEMA
from tests.building import (
    naive_datetime,
    coin,
    day,
    frame,
    utc_datetime,
    make_quote,
    make_quote_series,
)
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture
def bronze(spark):
    return partial(frame, spark)


def changed(coin_id, change, cap=100):
    return make_quote(0, coin_id, cap=cap, **{CHANGE_24H: change})


def make_price_lookups_df(spark, *requests):
    rows = (
        {"lookup_id": i, "symbol": s, "asked_at": ts}
        for i, (s, ts) in enumerate(requests)
    )
    return frame(spark, rows, PRICE_LOOKUP_SCHEMA)


@pytest.mark.parametrize(
    ("closes", "supplies", "factors", "adjusted"),
    [
        ([100, 100, 1, 1], [10, 10, 1000, 1000], {2: 100}, [1] * 4),
        ([100, 100, 1, 1, 1], [10, 10, 0, 1000, 1000], {2: 100}, [1] * 5),
        ([100, 100, 100, 1, 1], [10, 10, 1000, 1000, 1000], {3: 100}, [1] * 5),
        ([1, 2, 2, 8], [80, 40, 40, 10], {1: 0.5, 3: 0.25}, [8] * 4),
        ([8, 6], [10, 20], {1: 2}, [4, 6]),
        ([8, 6.5], [10, 20], {}, [8, 6.5]),
        ([8, 4], [10, 19], {}, [8, 4]),
        ([100, 99, 1], [10, 1000, 1000], {}, [100, 99, 1]),
    ],
)
def test_split_date_is_the_day_of_the_price_jump(
    bronze, closes, supplies, factors, adjusted
):
    pairs = enumerate(zip(closes, supplies))
    rows = [
        make_quote(24 * n, "a", price, circulating_supply=supply)
        for n, (price, supply) in pairs
    ]
    result = adjust_prices_for_splits(bronze(rows)).orderBy("day")
    expected = [(factors.get(n), price) for n, price in enumerate(adjusted)]
    assert collect_rows(result, "split_factor", "adjusted_price") == expected


def test_attribution_decomposes_market_cap_change(bronze):
    rows = [
        make_quote(0, "a", 2.0, 200),
        make_quote(24, "a", 3.0, 330),
        make_quote(0, "gone", cap=50),
    ]
    rows += [
        make_quote(24, "gone", cap=0),
        make_quote(24, "new", cap=7),
        make_quote(72, "a"),
    ]
    result = attribution.market_cap_attribution(bronze(rows))
    assert_rows_equal(result, [(day(1), 250, 100.0, 30.0, 7, 50, 337)])


def test_as_of_lookup_is_inclusive_and_breaks_ties_by_market_cap(spark, bronze):
    rows = [
        make_quote(1, "small", 9.0, 1, symbol="x"),
        make_quote(1, "large", 2.0, 5, symbol="x"),
    ]
    lookups_df = make_price_lookups_df(
        spark,
        ("X", utc_datetime(1, -1)),
        ("X", utc_datetime(1)),
        ("x", utc_datetime(1)),
        ("X", utc_datetime(3)),
    )
    result = lookups.get_prices_as_of(
        lookups_df, bronze([*rows, make_quote(2, "small", 8.0, 1, symbol="x")])
    )
    assert_rows_equal(
        result.select("lookup_id", "current_price"),
        [(0, None), (1, 2.0), (2, None), (3, 8.0)],
    )


def test_lookup_result_is_fresh_for_exactly_five_minutes(spark, bronze):
    requests = [("A", utc_datetime(1, seconds * 10**6)) for seconds in (-1, 300, 302)]
    lookups_df = make_price_lookups_df(
        spark, *requests, ("a", utc_datetime(2)), (None, utc_datetime(2))
    )
    result = lookups.compute_service_levels(lookups_df, bronze([make_quote(1, "a")]))
    assert_rows_equal(result, [(day(0), 5, 1, 1, 1, 2, 301.0, 302.0)])


def test_daily_and_weekly_candles_have_exclusive_end_boundaries(bronze):
    rows = [
        make_quote(0, "a", 2.0),
        make_quote(0, "a", 3.0),
        make_quote(utc_datetime(168, -1), "a"),
        make_quote(168, "a", 5.0),
    ]
    assert_rows_equal(
        prices.build_candles(bronze(rows)).drop("id"),
        [
            ("day", day(0), 3.0, 3.0, 3.0, 3.0, 1),
            ("day", day(6), 1.0, 1.0, 1.0, 1.0, 1),
            ("day", day(7), 5.0, 5.0, 5.0, 5.0, 1),
            ("week", day(0), 3.0, 3.0, 1.0, 1.0, 2),
            ("week", day(7), 5.0, 5.0, 5.0, 5.0, 1),
            ("month", date(2025, 10, 1), 3.0, 5.0, 1.0, 5.0, 3),
        ],
    )


def test_period_returns_require_a_close_on_the_exact_lookback_date(bronze):
    rows = [
        make_quote(24 * n, "a", price)
        for n, price in {0: 1.0, 23: 2.0, 29: 8.0, 30: 4.0}.items()
    ]
    result = prices.period_returns(bronze(rows)).drop("id", "close_price")
    null_returns = [(day(n), None, None, None) for n in (0, 23, 29)]
    assert_rows_equal(result, [*null_returns, (day(30), -50.0, 100.0, 300.0)])


def test_moving_averages_span_seven_and_thirty_calendar_days(bronze):
    closes = {0: 1.0, 1: 2.0, 23: 9.0, 24: 6.0, 30: 3.0}
    result = prices.rolling_statistics(
        bronze(make_quote(24 * n, "a", p) for n, p in closes.items())
    )
    volatility = math.log(3) / math.sqrt(2) * math.sqrt(365)
    assert_rows_equal(
        result.filter("close_price = 3"), [("a", day(30), 3.0, 4.5, 5.0, 2, volatility)]
    )


def test_trailing_range_excludes_prices_exactly_24_hours_old(bronze):
    rows = [
        make_quote(0, "a", 5.0),
        make_quote(utc_datetime(24, -1), "a", 5.0),
        make_quote(24, "a"),
        make_quote(48, "a", 6.0),
    ]
    assert_rows_equal(
        prices.compute_trailing_range(bronze(rows)).drop("id", "price"),
        [
            (naive_datetime(0), 5.0, 5.0, 1, True),
            (naive_datetime(24, -1), 5.0, 5.0, 2, False),
            (naive_datetime(24), 5.0, 1.0, 2, False),
            (naive_datetime(48), 6.0, 6.0, 1, True),
        ],
    )


def test_missing_days_are_forward_filled_up_to_the_last_close(bronze):
    result = prices.filled_daily_prices(
        bronze(make_quote_series("a", [1.0, None, None, 2.0]))
    )
    expected = [(day(0), 1.0, 0), (day(1), 1.0, 1), (day(2), 1.0, 2), (day(3), 2.0, 0)]
    assert_rows_equal(result.select("day", "close_price", "days_stale"), expected)


def test_twap_carries_prices_across_midnight_for_at_most_24_hours(bronze):
    rows = [
        make_quote(12, "a", 1.0),
        make_quote(21, "a", 5.0),
        make_quote(100, "a", 9.0),
    ]
    result = prices.time_weighted_daily_price(bronze(rows))
    assert_rows_equal(
        result, [("a", day(0), 2.0, 12 * 3600.0), ("a", day(1), 5.0, 21 * 3600.0)]
    )


def test_max_drawdown_picks_earliest_tie_and_recovers_at_peak_price(bronze):
    rows = make_quote_series(
        "a", [4.0, 2.0, 3.0, 4.0, 8.0, 4.0], 1
    ) + make_quote_series("rising", [1.0, 1.0, 2.0], 1)
    assert_rows_equal(
        prices.max_drawdown(bronze(rows)),
        [
            (
                "a",
                0.5,
                naive_datetime(0),
                4.0,
                naive_datetime(1),
                2.0,
                naive_datetime(3),
            ),
            ("rising", 0.0, *[None] * 5),
        ],
    )


def test_volume_surge_requires_five_times_median_and_ten_days_of_history(bronze):
    cases = {
        "surge": (10, 30, 50.0),
        "low": (10, 30, 49.9),
        "young": (9, 30, 99.0),
        "old": (10, 31, 99.0),
    }
    rows = [
        row
        for coin_id, (days, last_day, volume) in cases.items()
        for row in (
            *make_quote_series(coin_id, [1.0] * days),
            make_quote(24 * last_day, coin_id, total_volume=volume),
        )
    ]
    assert_rows_equal(
        prices.find_volume_surges(bronze(rows)),
        [("surge", day(30), 50.0, 10.0, 10, 5.0)],
    )


def test_dollar_peg_requires_seven_of_ten_prices_and_breaks_beyond_two_cents(bronze):
    rows = make_quote_series("pegged", [0.99, 1.01, *[1.0] * 5, 0.98, 0.97, 1.02], 1)
    rows += make_quote_series("loose", [1.0] * 6 + [0.9] * 4, 1) + make_quote_series(
        "young", [1.0] * 8 + [0.9], 1
    )
    assert_rows_equal(
        prices.find_dollar_peg_breaks(bronze(rows)),
        [("pegged", naive_datetime(8), naive_datetime(9), 1, 0.97, 0.97)],
    )


def test_trend_signals_skip_missing_days(bronze):
    result = trends.trend_signals(
        bronze(make_quote_series("a", [1.0, None, 352.0, 339.0]))
    )
    assert_rows_equal(
        result.drop("id", "close_price"),
        [
            (day(0), 1.0, 1.0, None),
            (day(2), 55.0, 27.0, 100.0),
            (day(3), 1283 / 13, 451 / 9, 35100 / 365),
        ],
    )


def test_breadth_gainer_threshold_is_half_a_basis_point(bronze):
    rows = [
        changed("a", 0.005),
        changed("b", 0.004),
        changed("c", -0.005),
        changed("d", 4.0, 0),
    ]
    result = market.breadth(bronze([*rows, changed("e", None)]))
    assert_rows_equal(result, [(day(0), 5, 400, 2, 1, 1.001, 0.0045, 0.004 / 3)])


def test_concentration_counts_coins_until_cumulative_share_reaches_99_percent(bronze):
    rows = [
        make_quote(0, "top", cap=80),
        *(make_quote(0, f"c{n}", cap=int(n > 0)) for n in range(21)),
    ]
    assert_rows_equal(
        market.concentration(bronze(rows)),
        [(day(0), 21, "top", 0.8, 0.89, 0.99, 0.642, 20)],
    )


def test_top_movers_exclude_unchanged_coins_and_break_ties_by_id(bronze):
    rows = map(changed, "abcdef", [1.0, 1.0, 2.0, 0.0, -0.001, None])
    result = market.top_movers(bronze(rows), n=2).select("side", "position", "id")
    assert_rows_equal(
        result, [("gainer", 1, "c"), ("gainer", 2, "a"), ("loser", 1, "e")]
    )


def test_ranks_are_compared_with_the_previous_calendar_day(bronze):
    rows = [
        make_quote(0, "a"),
        make_quote(0, "b"),
        make_quote(24, "a"),
        make_quote(24, "b", cap=101),
        make_quote(72, "a"),
    ]
    assert_rows_equal(
        market.rank_changes(bronze(rows)).select("id", "cap_rank", "places_gained"),
        [("a", 1, None), ("b", 2, None), ("a", 2, -1), ("b", 1, 1), ("a", 1, None)],
    )


def test_day_without_quotes_does_not_end_a_top_n_streak(bronze):
    rows = [
        *make_quote_series("a", [1.0, None, 1.0, 1.0, 1.0]),
        make_quote(72, "b", cap=101),
    ]
    assert_rows_equal(
        market.spells_in_top(bronze(rows), n=1).drop("best_rank"),
        [
            ("a", day(0), day(2), 2, False),
            ("b", day(3), day(3), 1, False),
            ("a", day(4), day(4), 1, True),
        ],
    )


def test_price_index_uses_constituents_from_the_previous_market_day(bronze):
    rows = [
        make_quote(0, "a", 1.0, 300),
        make_quote(0, "b"),
        make_quote(0, "c", 1.0, 1),
    ]
    result = market.price_index(
        bronze([*rows, make_quote(48, "a", 2.0), make_quote(48, "c", 9.0, 999)]), n=2
    )
    assert_rows_equal(
        result, [(day(0), 0, 0, 1.0, 1000.0), (day(2), 2, 1, 1.75, 1750.0)]
    )


def test_excess_weight_is_redistributed_until_within_the_limit(bronze):
    rows = [
        make_quote(0, coin_id, cap=cap) for coin_id, cap in zip("abcd", (80, 15, 3, 2))
    ]
    result = market.capped_weights(bronze([*rows, make_quote(24, "alone")]), limit=0.4)
    weights = [("a", 0.4), ("b", 0.4), ("c", 0.12), ("d", 0.08), ("alone", 1.0)]
    assert_rows_equal(result.select("id", "weight"), weights)


def test_tier_lower_bound_is_inclusive(bronze):
    rows = [make_quote(0, "a", cap=10**9), make_quote(168, "a", cap=10**9 - 1)]
    rows += [make_quote(167, "b", cap=10**7), make_quote(168, "c", cap=10**7 - 1)]
    transitions = [("large", "mid"), ("mid", "absent"), ("absent", "small")]
    assert_rows_equal(
        market.tier_transitions(bronze(rows)),
        [(day(7), *tiers, 1) for tiers in transitions],
    )


def test_symbol_collisions_ignore_case_but_not_whitespace(bronze):
    tickers = {"a": ("x", 5), "b": ("X", 9), "c": ("x", 5), "d": ("x ", 99)}
    rows = [
        make_quote(0, coin_id, cap=cap, symbol=symbol)
        for coin_id, (symbol, cap) in tickers.items()
    ]
    assert_rows_equal(
        coins.symbol_collisions(bronze(rows)), [(day(0), "X", 3, "b", 9, "a", 5)]
    )


def test_reverting_to_an_earlier_label_creates_a_new_version(bronze):
    rows = [
        make_quote(n, "a", None, symbol=symbol)
        for n, symbol in enumerate(["x", "X", "y", None, "x"])
    ]
    assert_rows_equal(
        coins.build_label_history(bronze(rows)).drop("id", "name"),
        [
            (1, "X", naive_datetime(0), naive_datetime(2), 2),
            (2, "Y", naive_datetime(2), naive_datetime(4), 1),
            (3, "X", naive_datetime(4), None, 1),
        ],
    )


def test_cohort_survival_includes_empty_weeks_and_returning_coins(bronze):
    result = coins.cohort_survival(
        bronze([make_quote(0, "a"), make_quote(167, "b"), make_quote(336, "a")])
    )
    assert_rows_equal(
        result, [(day(0), 0, 2, 2, 1.0), (day(0), 1, 2, 0, 0.0), (day(0), 2, 2, 1, 0.5)]
    )


def test_identity_groups_match_on_valid_logo_or_both_symbol_and_name(bronze):
    logo = "https://logos.example.invalid/1"
    rows = [
        make_quote(0, "a", image=logo),
        make_quote(0, "b", image=logo),
        make_quote(0, "c", symbol="B", name="b"),
    ]
    rows += [
        make_quote(0, "d", symbol="a", image="missing.png"),
        make_quote(0, "e", image="missing.png"),
    ]
    groups = [*((coin_id, "a", 3) for coin_id in "abc"), ("d", "d", 1), ("e", "e", 1)]
    assert_rows_equal(coins.build_identity_groups(bronze(rows)), groups)


def test_correlations_and_betas_require_twenty_returns(bronze):
    closes = [1.0, 2.0] * 10 + [1.0]
    rows = make_quote_series("market", closes) + make_quote_series(
        "opposite", [p**-2 for p in closes], cap=0
    )
    rows += make_quote_series("flat", [1.0] * 21, cap=0) + make_quote_series(
        "young", closes[:20], cap=0
    )

    correlations = [
        ("flat", "market", 20, None),
        ("flat", "opposite", 20, None),
        ("market", "opposite", 20, -1.0),
    ]
    assert_rows_equal(correlation.tracked_correlations(bronze(rows)), correlations)
    betas = [
        ("flat", 20, 0.0, None),
        ("market", 20, 1.0, 1.0),
        ("opposite", 20, -2.0, -1.0),
    ]
    assert_rows_equal(correlation.market_beta(bronze(rows)), betas)


def test_daily_mean_return_is_not_clipped(bronze):
    signals_df = build_daily_market_signals(bronze(make_quote_series("a", [1.0, 10.0])))
    assert_rows_equal(
        signals_df.select("mean_return", "clipped_return"), [(math.log(10), 0.3)]
    )


def test_dashboard_views_do_not_require_a_position_column(spark):
    changes = [0.01, 0.0, -0.03, None, *[1.0] * 7]
    rows = [
        coin(f"c{n}", cap=(11 - n) * 250_000_000, **{CHANGE_24H: c})
        for n, c in enumerate(changes)
    ]
    top_df = frame(spark, reversed(rows), SUMMARY_SCHEMA)

    assert_rows_equal(views.count_gainers(top_df), [(8, 11)])
    assert_rows_equal(views.mean_top_change(top_df), [(0.698,)])
    assert_rows_equal(
        views.market_cap_series(top_df),
        [(n + 1, f"C{n}", 2.75 - n / 4) for n in range(10)],
    )
    assert_rows_equal(
        views.change_series(top_df),
        [(n + 1, f"c{n}", c) for n, c in enumerate(changes)],
    )
