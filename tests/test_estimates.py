"""Test that sketch and search results stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from marketlayers.catalog import QUERIES
from marketlayers.definitions import build_standalone_sql
from tests import brute_force
from tests.comparing import assert_rows_equal, collect_rows, run_sql


@pytest.fixture
def exact(data_dir):
    return lambda sql: collect_rows(run_sql(build_standalone_sql(sql), data_dir))


@pytest.fixture
def result(spark, data_dir):
    return lambda name: collect_rows(QUERIES[name](spark, data_dir))


def test_approx_distinct_coins_within_error_bound(result, exact):
    quotes = exact("SELECT day, id FROM usable")
    actual = result("approx_distinct_coins")

    assert sorted(row[:2] for row in actual) == sorted(
        Counter(day for day, _ in quotes).items()
    )
    for day, _, *estimates in actual:
        for estimate, window_days in zip(estimates, (1, 7, 30, math.inf)):
            exact_count = len(
                {
                    coin_id
                    for quote_day, coin_id in quotes
                    if 0 <= (day - quote_day).days < window_days
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quote_age_quantiles_within_rank_error(result, exact):
    sql = """
        SELECT day, list_sort(list((epoch_us(observed_at) - epoch_us(last_updated)) / 1e6))
        FROM silver WHERE last_updated IS NOT NULL GROUP BY day
    """
    ages_by_day = dict(exact(sql))
    actual = result("approx_quote_age_quantiles")

    assert sorted(row[0] for row in actual) == sorted(ages_by_day)
    for day, quote_count, *estimates, max_age in actual:
        ages = ages_by_day[day]
        assert (quote_count, max_age) == (len(ages), ages[-1])
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            min_rank = max(1, math.floor((quantile - 0.002) * quote_count))
            max_rank = min(quote_count, math.ceil((quantile + 0.002) * quote_count + 1))
            assert ages[min_rank - 1] <= estimate <= ages[max_rank - 1]


def test_approx_popular_symbols_within_error_bound(result, exact):
    sql = """
        SELECT date_trunc('week', make_timestamp(epoch_us(asked_at)))::DATE AS week, upper(symbol)
        FROM price_lookups WHERE symbol IS NOT NULL
    """
    lookups = exact(sql)
    exact_counts = Counter(lookups)
    weekly_totals = Counter(week for week, _ in lookups)
    actual = result("approx_popular_symbols")

    rows_per_key = Counter(row[:2] for row in actual)
    assert all(
        rows_per_key[key] == 1
        for key, count in exact_counts.items()
        if 100 * count >= weekly_totals[key[0]]
    )
    for week, symbol, estimate, total in actual:
        assert total == weekly_totals[week]
        assert (
            abs(estimate - exact_counts[week, symbol])
            <= 0.005 * total
            <= exact_counts[week, symbol]
        )


def test_correlation_spanning_tree_matches_brute_force(spark, data_dir, exact):
    sql = """
        SELECT id_a, id_b, correlation FROM tracked_correlations WHERE correlation IS NOT NULL
    """
    edges = sorted(exact(sql), key=lambda edge: (-round(edge[2], 9), *edge[:2]))
    assert edges
    assert_rows_equal(
        QUERIES["correlation_spanning_tree"](spark, data_dir), brute_force.forest(edges)
    )


def test_approx_comoving_coins_meets_recall_target(spark, sample_dir):
    vectors = brute_force.load_return_vectors(sample_dir)
    true_pairs = brute_force.find_similar_pairs(vectors.index, vectors.to_numpy(), 0.9)
    actual = collect_rows(QUERIES["approx_comoving_coins"](spark, sample_dir))

    assert actual
    assert len(
        brute_force.validate_and_find_missed_pairs(actual, true_pairs)
    ) <= math.ceil(0.1 * len(true_pairs))
