"""Evaluate models on held-out rows or on synthetic data with known patterns."""

from __future__ import annotations

import math
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from marketlayers.definitions import build_standalone_sql
from marketlayers.functions.times import ingestion_day
from marketlayers.models.anomalies import score_quotes
from marketlayers.models.delistings import delisting_watchlist, predict_delistings
from marketlayers.models.factors import return_factors
from marketlayers.models.forecasts import (
    forecast_volume,
    forecast_next_day,
    predict_large_moves,
)
from marketlayers.models.regimes import detect_regimes
from marketlayers.models.segments import FEATURES, cluster_coins
from marketlayers.schema import SNAPSHOT_COL
from marketlayers.sources.inputs import BRONZE_QUOTES
from tests import brute_force
from tests.building import frame, make_quote, format_ingestion_timestamp
from tests.comparing import to_arrow_table, assert_tables_equal, collect_rows, run_sql


def to_pandas(df):
    return to_arrow_table(df).to_pandas()


def generate_random_walks(coins, days, volatility):
    """Generate one random-walk quote per coin per day, with log-return stddev `volatility(day)`."""
    rng, rows = Random(1), []
    for coin_index in range(coins):
        price = rng.uniform(1, 100)
        for day in range(days):
            price *= math.exp(rng.gauss(0, volatility(day)))
            fields = {
                "circulating_supply": 1e6,
                "total_volume": rng.lognormvariate(10, 0.2),
            }
            rows.append(
                make_quote(
                    24 * day, f"c{coin_index}", price, int(price * 1e6), **fields
                )
            )
    return rows


def test_volume_forecast_beats_previous_day_baseline(sample_bronze, sample_dir):
    query = """
        SELECT v.id, v.day, ln(p.volume) AS previous_log_volume, ln(v.volume) AS actual_log_volume
        FROM volumes v JOIN volumes p ON p.id = v.id AND p.day = v.day - 1
        WHERE v.day > (SELECT max(day) FROM volumes) - 14
    """
    predictions, metrics = forecast_volume(sample_bronze)
    pdf = to_pandas(predictions)
    rmse = math.sqrt(((pdf.predicted_log_volume - pdf.actual_log_volume) ** 2).mean())

    expected = run_sql(build_standalone_sql(query), sample_dir)
    assert_tables_equal(predictions.drop("predicted_log_volume"), expected)
    assert metrics["rmse"] == pytest.approx(rmse)
    assert rmse <= 0.95 * metrics["baseline_rmse"]


def test_large_move_auc_beats_chance(sample_bronze, sample_dir):
    query = """
        SELECT c.id, c.day, c.close_price / p.close_price NOT BETWEEN 0.95 AND 1.05 AS large_move
        FROM closes c JOIN closes p ON p.id = c.id AND p.day = c.day - 1
        WHERE c.day > (SELECT max(day) FROM closes) - 14
    """
    predictions, metrics = predict_large_moves(sample_bronze)
    pdf = to_pandas(predictions)
    auc = brute_force.area_under_roc(pdf.large_move, pdf.probability)

    assert_tables_equal(
        predictions.drop("probability"),
        run_sql(build_standalone_sql(query), sample_dir),
    )
    assert auc >= 0.6 and metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_delisting_auc_beats_chance_on_held_out_coins(sample_bronze, sample_dir):
    query = """
        SELECT id, day, max(day) OVER (PARTITION BY id) <= day + 7 AS delisted_soon
        FROM closes
        QUALIFY day <= max(day) OVER () - 14
    """
    predictions, metrics = predict_delistings(sample_bronze)
    pdf = to_pandas(predictions)
    auc = brute_force.area_under_roc(pdf.delisted_soon, pdf.probability)

    assert_tables_equal(
        predictions.drop("probability"),
        run_sql(build_standalone_sql(query), sample_dir),
    )
    assert auc >= 0.65 and metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize(
    ("forecast", "estimate"),
    [(forecast_volume, "predicted_log_volume"), (predict_large_moves, "probability")],
)
def test_forecast_has_no_target_day_leakage(sample_bronze, forecast, estimate):
    last_day = sample_bronze.agg(F.max(ingestion_day())).first()[0]
    factor = when(ingestion_day() == last_day, 3).otherwise(1)
    columns = ("current_price", "market_cap", "total_volume")
    perturbed_df = sample_bronze.withColumns(
        {name: col(name) * factor for name in columns}
    )

    def get_predictions(bronze):
        return to_pandas(forecast(bronze).predictions.orderBy("id", "day"))[estimate]

    np.testing.assert_allclose(
        get_predictions(perturbed_df), get_predictions(sample_bronze), rtol=1e-6
    )


def test_next_day_forecast_matches_first_backtest_day(sample_bronze):
    cutoff = sample_bronze.agg(F.max(ingestion_day())).first()[0] - timedelta(days=14)
    forecast = to_pandas(
        forecast_next_day(sample_bronze.where(ingestion_day() <= cutoff))
    )
    join_keys = ["id", "day"]
    volumes = to_pandas(forecast_volume(sample_bronze).predictions).merge(
        forecast, on=join_keys
    )
    moves = to_pandas(predict_large_moves(sample_bronze).predictions).merge(
        forecast, on=join_keys
    )

    assert set(forecast.day) == {cutoff + timedelta(days=1)} and forecast.id.is_unique
    assert min(len(volumes), len(moves)) > 0.8 * len(forecast)
    np.testing.assert_allclose(
        volumes.predicted_log_volume_x, volumes.predicted_log_volume_y
    )
    np.testing.assert_allclose(
        moves.probability, moves.large_move_probability, atol=1e-4
    )


def test_next_day_forecast_covers_last_day_coins_including_zero_volume(spark):
    rows = generate_random_walks(coins=2, days=10, volatility=lambda day: 0.05)
    rows += [
        make_quote(0, "gone"),
        make_quote(24 * 9, "untraded", total_volume=0.0),
        make_quote(24 * 9, None),
    ]
    forecast = to_pandas(forecast_next_day(frame(spark, rows * 2)).orderBy("id"))

    assert list(forecast.id) == ["c0", "c1", "untraded"]
    assert list(np.isfinite(forecast.predicted_log_volume)) == [True, True, False]
    assert forecast.large_move_probability.between(0, 1).all()
    assert forecast_next_day(frame(spark, [])).isEmpty()


def test_watchlist_ranks_coin_with_declining_volume_first(spark):
    # Each synthetic coin's volume drops in the week before its last day. The history ends on
    # day 59, so the delisting of the coin that lasts until day 62 has not been observed yet.
    rng = Random(3)
    last_days = [*range(20, 45, 2), 62, *range(100, 120)]
    rows = [
        make_quote(
            24 * day,
            f"c{last_day}",
            total_volume=rng.uniform(4, 6) / (9 if last_day - day <= 7 else 1),
        )
        for last_day in last_days
        for day in range(min(last_day + 1, 60))
    ]
    probabilities = (
        to_pandas(delisting_watchlist(frame(spark, rows))).set_index("id").probability
    )

    assert set(probabilities.index) == {
        f"c{last_day}" for last_day in last_days if last_day >= 59
    }
    assert probabilities["c62"] > 0.5 > probabilities.drop("c62").max()


def test_clusters_are_compact_and_assign_coins_to_nearest_centroid(
    sample_bronze, sample_dir
):
    query = """
        SELECT id, avg(ln(market_cap)) AS log_cap,
               avg(ln(total_volume / market_cap)) AS log_turnover,
               avg(ln(1 + abs(price_change_percentage_24h))) AS log_move
        FROM usable
        WHERE market_cap > 0 AND total_volume > 0 AND price_change_percentage_24h IS NOT NULL
        GROUP BY id HAVING count(*) >= 10
    """
    clustered_df = cluster_coins(sample_bronze)
    coins = to_pandas(clustered_df)
    points = coins[list(FEATURES)]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(coins.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert_tables_equal(
        clustered_df.drop("cluster"), run_sql(build_standalone_sql(query), sample_dir)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == coins.cluster).mean() >= 0.95
    assert distances[coins.index, coins.cluster].sum() <= 0.6 * points.size


def test_return_factors_match_svd(spark, data_dir):
    vectors = brute_force.load_return_vectors(data_dir)
    factors = to_pandas(return_factors(BRONZE_QUOTES.read(spark, data_dir)))
    loadings = factors.pivot(index="day", columns="factor", values="loading")
    expected_shares = np.linalg.svd(vectors, compute_uv=False)[:3] ** 2 / len(vectors)

    assert list(loadings.index) == list(vectors.columns)
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(((vectors @ loadings) ** 2).mean(), expected_shares)
    np.testing.assert_allclose(
        factors.groupby("factor").explained_share.max(), expected_shares
    )


def test_injected_anomalies_are_flagged_for_review(spark):
    rows = generate_random_walks(coins=20, days=30, volatility=lambda day: 0.02)
    # Inject one anomaly into each of three coins.
    rows[15]["current_price"] *= 10
    rows[45]["total_volume"] *= 1000
    rows[75]["last_updated"] = format_ingestion_timestamp(-500)

    scored = to_pandas(score_quotes(frame(spark, rows)))
    flagged = scored[scored.needs_review].set_index("id").main_deviation

    assert len(scored) == len(rows)
    assert sorted(flagged.index) == ["c0", "c1", "c2"]
    assert (flagged["c1"], flagged["c2"]) == ("volume", "freshness")


def test_detects_change_points_of_high_volatility_regime(spark):
    rows = generate_random_walks(
        coins=40, days=60, volatility=lambda day: 0.06 if 25 <= day < 40 else 0.02
    )
    changes_df = detect_regimes(frame(spark, rows)).where("is_change").orderBy("day")

    change_points = [
        (day.isoformat(), regime)
        for day, regime in collect_rows(changes_df, "day", "regime")
    ]
    assert change_points == [
        (format_ingestion_timestamp(24 * 25)[:10], "turbulent"),
        (format_ingestion_timestamp(24 * 40)[:10], "calm"),
    ]


def test_small_daily_moves_do_not_split_market_wide_volatility_regime(spark):
    rng = Random(2)
    market_returns = [
        rng.gauss(0, 0.04 if 40 <= day < 80 else 0.01) for day in range(120)
    ]
    levels = {
        format_ingestion_timestamp(24 * day): level
        for day, level in enumerate(np.exp(np.cumsum(market_returns)))
    }
    rows = generate_random_walks(coins=30, days=120, volatility=lambda day: 0.02)
    for row in rows:
        row["current_price"] *= levels[row[SNAPSHOT_COL]]

    regimes = to_pandas(detect_regimes(frame(spark, rows)).orderBy("day"))
    expected = ["turbulent" if 40 <= day < 80 else "calm" for day in range(1, 120)]
    assert regimes.is_change.sum() == 2 and (regimes.regime == expected).mean() >= 0.9


@pytest.mark.parametrize(
    "model",
    [
        forecast_volume,
        predict_large_moves,
        predict_delistings,
        delisting_watchlist,
        cluster_coins,
        return_factors,
        score_quotes,
        detect_regimes,
    ],
)
@pytest.mark.parametrize("market", ["odd", "constant", "empty"])
def test_model_outputs_are_finite_for_degenerate_input(spark, odd_dir, model, market):
    bronze = {
        "odd": BRONZE_QUOTES.read(spark, odd_dir),
        "constant": frame(spark, [make_quote(24 * day, "a") for day in range(30)]),
        "empty": frame(spark, []),
    }[market]
    result = model(bronze)
    pdf = to_pandas(getattr(result, "predictions", result))

    numeric_outputs = pdf.drop(columns=bronze.columns, errors="ignore").select_dtypes(
        "number"
    )
    assert np.isfinite(numeric_outputs).all(axis=None)
    assert len(pdf) or market != "odd"
