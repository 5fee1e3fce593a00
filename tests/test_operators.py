"""Compare distributed operators with brute-force references on data skewed towards one hot key."""

from __future__ import annotations

import itertools
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    isnull,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from marketlayers.functions.times import HOUR
from marketlayers.operators.graph import connected_components, spanning_forest
from marketlayers.operators.keys import prefilter_by_keys
from marketlayers.operators.ranking import rank_within_groups
from marketlayers.operators.runs import find_runs
from marketlayers.operators.similarity import similar_pairs
from marketlayers.operators.skew import TASK_ROWS_SETTING
from marketlayers.operators.sliding import trailing_extremes
from marketlayers.operators.timeline import (
    Timeline,
    next_value,
    aggregate_preceding,
    aggregate_following,
    previous_value,
)
from marketlayers.runtime import settings
from marketlayers.schema import LONG, STRING, TIMESTAMP, build_schema
from tests import brute_force
from tests.building import frame, utc_datetime
from tests.comparing import assert_rows_equal, collect_rows


def _generate_histories():
    """Generate ordered (minute, value) pairs per key, including a dense burst for the hot key."""
    rng = Random(1)
    minutes_by_key = {
        "busy": sorted({*rng.sample(range(6000), 150), *range(3000, 3200)}),
        "quiet": [0, 60, 61, 5000],
        "single": [7],
    }
    return {
        key: [(minute, rng.choice([1, 1, 1, 2, 9])) for minute in minutes]
        for key, minutes in minutes_by_key.items()
    }


HISTORIES = _generate_histories()


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable AQE coalescing, which would put all rows in one partition and hide boundary bugs."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def events(spark):
    rows = (
        {
            "key": key,
            "at": utc_datetime(micros=minute * 60_000_000),
            "minute": minute,
            "value": value,
        }
        for key, history in HISTORIES.items()
        for minute, value in history
    )
    return frame(
        spark, rows, build_schema(key=STRING, at=TIMESTAMP, minute=LONG, value=LONG)
    )


def build_timeline(events):
    duplicated_df = events.union(events)
    return Timeline.of(
        duplicated_df, "key", "at", minute=F.max("minute"), value=F.max("value")
    )


@pytest.fixture(params=["whole", "split"])
def timeline(request, events):
    if request.param == "split":
        request.getfixturevalue("split_keys")
    return build_timeline(events)


def test_only_hot_key_is_split_across_partitions(events, split_keys):
    hot_key_df = build_timeline(events).scan(before=previous_value(col("value"))).busy
    partition_counts = hot_key_df.groupBy("key", spark_partition_id()).agg(
        count("before").alias("rows")
    )

    keys, row_counts = zip(*collect_rows(partition_counts, "key", "rows"))
    assert set(keys) == {"busy"} and max(row_counts) < 0.6 * len(HISTORIES["busy"])


def test_scans_cross_block_boundaries(timeline):
    value = col("value")
    sparse_minute = when(col("minute") % 50 == 0, col("minute"))
    scans = {
        "last_rare": previous_value(sparse_minute),
        "next_rare": next_value(sparse_minute),
        "total": aggregate_preceding(F.sum, value),
        "least": aggregate_following(F.min, value),
    }
    expected = [
        (
            key,
            minute,
            max((m for m, _ in history[:n] if m % 50 == 0), default=None),
            min((m for m, _ in history[n + 1 :] if m % 50 == 0), default=None),
            sum(v for _, v in history[:n]) if n else None,
            min((v for _, v in history[n + 1 :]), default=None),
        )
        for key, history in HISTORIES.items()
        for n, (minute, _) in enumerate(history)
    ]
    assert_rows_equal(
        timeline.scan(**scans).rows().select("key", "minute", *scans), expected
    )


def test_runs_are_merged_across_blocks(timeline):
    def get_state(event):
        minute, value = event
        return 0 if 2900 < minute < 3150 else value

    expected = []
    for key, history in HISTORIES.items():
        runs = [list(run) for _, run in itertools.groupby(history, get_state)]
        for n, run in enumerate(runs, 1):
            expected.append((key, n, len(run), run[-1][0], n == len(runs)))

    states = timeline.with_columns(
        state=expr("if(minute > 2900 AND minute < 3150, 0, value)")
    )
    result = find_runs(states, "state", last=(F.max, col("minute")))
    assert_rows_equal(
        result.select("key", "run", "observations", "last", isnull("next_at")), expected
    )


@pytest.mark.parametrize("hours", [1, 24])
def test_trailing_extremes(timeline, hours):
    expected = []
    for key, history in HISTORIES.items():
        for minute, _ in history:
            window = [
                v * m % 101 for m, v in history if minute - 60 * hours < m <= minute
            ]
            expected.append((key, minute, max(window), min(window), len(window)))

    varied_timeline = timeline.with_columns(value=col("value") * col("minute") % 101)
    result = trailing_extremes(varied_timeline, "value", hours * HOUR)
    assert_rows_equal(result.select("key", "minute", "high", "low", "rows"), expected)


@pytest.mark.parametrize("keys", [1, 10, 400])
def test_partition_size_is_bounded_regardless_of_key_cardinality(
    spark, split_keys, keys
):
    increasing_df = spark.range(4000).selectExpr(
        f"id % {keys} AS key", f"id DIV {keys} AS value"
    )
    increasing_df = increasing_df.withColumn("at", timestamp_seconds(60 * col("value")))
    coalesce_conf = {
        TASK_ROWS_SETTING: "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with settings(spark, coalesce_conf):
        timeline = Timeline.of(increasing_df, "key", "at", value=F.max("value"))
        result = trailing_extremes(timeline, "value", HOUR)
        result = result.withColumn("task", spark_partition_id()).toArrow()

    assert np.bincount(result["task"]).max() < 3 * 200
    expected = [(n, n, max(n - 59, 0), min(n + 1, 60)) for n in range(4000 // keys)]
    assert_rows_equal(result.select(["value", "high", "low", "rows"]), expected * keys)


@pytest.mark.parametrize("split", [True, False])
def test_ranks_and_running_sums_with_many_ties(events, split):
    expected = []
    for key, history in HISTORIES.items():
        values = sorted((value for _, value in history), reverse=True)
        ranked_sums = enumerate(itertools.accumulate(values), 1)
        expected += [
            (key, rank, len(values), running_sum, sum(values))
            for rank, running_sum in ranked_sums
        ]

    result = rank_within_groups(
        events, [desc("value")], ["key"], {"held": col("value")}, split
    )
    assert_rows_equal(
        result.select("key", "rank", "rank_total", "held", "held_total"), expected
    )


def test_prefilter_broadcasts_keys_only_within_limit(events):
    keys_df = events.select("key").filter(col("key") != "busy").distinct()

    assert set(collect_rows(prefilter_by_keys(events, keys_df, most=2), "key")) == {
        ("quiet",),
        ("single",),
    }
    assert prefilter_by_keys(events, keys_df, most=1) is events


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(2)
    nodes = [f"n{number:03}" for number in rng.sample(range(600), 600)]
    chain = nodes[:100]
    star = nodes[100:400]
    other_nodes = nodes[400:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += [
        (rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(120)
    ] * 2

    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), ["id_a", "id_b"])
    )
    roots = brute_force.smallest_reachable(edges)
    assert_rows_equal(
        connected_components(edges_df),
        [(n, root) for n, root in roots.items() if n != root],
    )


def test_spanning_forest_matches_single_pass_reference(spark):
    rng = Random(3)
    pairs = [
        *itertools.combinations("abcdefghij", 2),
        *itertools.combinations("xyz", 2),
    ]
    edges = [(a, b, rng.randrange(5)) for a, b in pairs]
    schema = build_schema(id_a=STRING, id_b=STRING, weight=LONG)
    edges_df = frame(spark, (dict(zip(schema.names, edge)) for edge in edges), schema)

    result = spanning_forest(
        edges_df.repartition(4), [desc("weight"), asc("id_a"), asc("id_b")]
    )
    assert_rows_equal(
        result, brute_force.forest(sorted(edges, key=lambda e: (-e[2], e[0], e[1])))
    )


def test_similar_pairs_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    originals = rng.standard_normal((120, 30))
    near_duplicates = originals[:60] + 0.35 * rng.standard_normal((60, 30))
    vectors = np.vstack([originals, near_duplicates, np.tile(originals[-1], (60, 1))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = [f"v{n:03}" for n in range(len(vectors))]
    columns = {
        "id": ids,
        "positions": [list(range(30))] * len(ids),
        "values": list(vectors),
    }

    result = similar_pairs(spark.createDataFrame(pa.table(columns)), 0.9, tile_size=10)
    true_pairs = brute_force.find_similar_pairs(ids, vectors, 0.9)
    missed_pairs = brute_force.validate_and_find_missed_pairs(
        collect_rows(result), true_pairs
    )
    assert len(missed_pairs) <= 2 and all(
        true_pairs[pair] < 0.99 for pair in missed_pairs
    )
