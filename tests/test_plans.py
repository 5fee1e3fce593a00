"""Test the physical plan properties that determine performance on large tables."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from marketlayers.analytics.prices import max_drawdown
from marketlayers.catalog import QUERIES
from marketlayers.operators import skew
from marketlayers.operators.gold import build_top
from marketlayers.operators.responses import deduplicate_responses
from marketlayers.operators.silver import build_silver
from marketlayers.operators.skew import TASK_ROWS_SETTING, join_totals
from marketlayers.plans.ingest import decoded
from marketlayers.quality.feed import profile_columns
from marketlayers.runtime import cached, settings
from marketlayers.schema import PAYLOAD_SCHEMA, RESPONSE_SCHEMA, SNAPSHOT_COL
from tests.building import (
    naive_datetime,
    coin,
    frame,
    make_quote,
    make_response,
    make_quote_series,
    write_parquet,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def query_plan(spark, sample_dir, plan_of):
    return lambda name: plan_of(QUERIES[name](spark, sample_dir))


def test_build_silver_avoids_shuffle_and_pushes_down_filters(query_plan):
    plan = query_plan("build_silver")

    assert "Exchange" not in plan and "Python" not in plan
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert (
        "IsNotNull(market_cap)" in pushed_filters
        and "GreaterThan(current_price,0.0)" in pushed_filters
    )


def test_build_top_avoids_global_sort(sample_bronze, plan_of):
    plan = plan_of(build_top(build_silver(sample_bronze)))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["top_by_market_cap", "market_first_page", "headline_history"]
)
def test_window_group_limit_precedes_single_shuffle(query_plan, name):
    _, before_shuffle = query_plan(name).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    "name", ["market_stats", "layer_row_counts", "market_cap_consistency"]
)
def test_statistics_scan_once_and_partially_aggregate_before_single_shuffle(
    query_plan, name
):
    _, before_shuffle = query_plan(name).split("Exchange")
    assert "partial_count" in before_shuffle and before_shuffle.count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["price_candles", "max_drawdown", "daily_rank_changes"]
)
def test_price_reports_prune_unused_columns(query_plan, name):
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*?)>", query_plan(name)))
    assert read_schemas == {
        "id:string,current_price:double,market_cap:bigint,ingestion_timestamp:string"
    }


@pytest.mark.parametrize(
    "name",
    [
        "frozen_price_runs",
        "isolated_price_spikes",
        "max_drawdown",
        "reported_change_audit",
        "time_weighted_daily_price",
        "trailing_24h_range",
    ],
)
def test_non_skewed_keys_are_shuffled_once(query_plan, name):
    assert query_plan(name).count("Exchange") == 1


def test_drawdown_does_not_reshuffle_non_skewed_keys_when_hot_key_is_present(
    spark, split_keys, plan_of
):
    constant_quotes = [
        row for n in range(200) for row in make_quote_series(f"c{n}", [1.0] * 5)
    ]
    bronze = frame(
        spark,
        [
            *constant_quotes,
            *make_quote_series("busy", [4.0, *[3.0] * 200, 1.0, 4.0], hours=1),
        ],
    )
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        result = max_drawdown(bronze)

    assert re.findall(r"Exchange \w+\((\w+)#.*, (\d+)\)", plan_of(result)) == [
        ("id", "10")
    ]
    hot_key_drawdown = (
        "busy",
        0.75,
        naive_datetime(0),
        4.0,
        naive_datetime(201),
        1.0,
        naive_datetime(202),
    )
    assert_rows_equal(
        result, [hot_key_drawdown, *((f"c{n}", 0.0, *[None] * 5) for n in range(200))]
    )


@pytest.mark.parametrize("name", ["price_lookups_as_of", "reported_change_audit"])
def test_as_of_lookups_avoid_cartesian_and_range_joins(query_plan, split_keys, name):
    assert not re.search(r"Cartesian|NestedLoop|Join .* (<=|>=) ", query_plan(name))


def test_profile_scans_and_partially_aggregates_each_column_separately(
    sample_bronze, plan_of
):
    with mock.patch.object(skew, "staged", lambda df, _: df):
        plan = plan_of(profile_columns(sample_bronze))

    scanned_columns = [
        re.findall(r"(\w+):", scan)
        for scan in re.findall(r"ReadSchema: struct<(.*?)>", plan)
    ]
    assert scanned_columns == [[name, SNAPSHOT_COL] for name in PAYLOAD_SCHEMA.names]
    assert (
        plan.count("partial_count(1)") == len(PAYLOAD_SCHEMA) and "Generate" not in plan
    )


@pytest.mark.parametrize("rows", [250, 500])
def test_profile_task_count_scales_with_row_count(spark, request, rows):
    bronze = frame(
        spark, make_quote_series("a", range(1, rows + 1), hours=0.01)
    ).coalesce(2)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    request.addfinalizer(lambda: sc.setLocalProperty("spark.jobGroup.id", None))
    with settings(spark, {TASK_ROWS_SETTING: "50"}):
        profile = profile_columns(bronze)

    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert (
        max(stage.numTasks for stage in stages if stage)
        == len(PAYLOAD_SCHEMA) * rows // 50
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    price_profile = profile.filter("column_name = 'current_price'").drop(
        "day", "column_name"
    )
    assert_rows_equal(price_profile, [(rows, 0, rows, 1.0, float(rows), None)])


def test_valid_response_body_is_parsed_once(query_plan):
    assert query_plan("build_bronze").count("from_json") == 1


def test_only_duplicate_responses_are_shuffled(spark, tmp_path, plan_of):
    rows = [make_response(response_id, 0, [coin("a")]) for response_id in (1, 2, 2, 3)]
    write_parquet(tmp_path / "responses.parquet", rows, RESPONSE_SCHEMA)
    responses = spark.read.parquet(str(tmp_path))

    plan = plan_of(deduplicate_responses(responses))
    passthrough_plan, shuffled_plan = re.split(r"Exchange hashpartitioning.*body", plan)
    assert (
        "LeftAnti" in passthrough_plan
        and "BroadcastHashJoin" in shuffled_plan
        and "LeftSemi" in shuffled_plan
    )
    for broadcast_limit in (1, 0):
        bodies = deduplicate_responses(responses, decoded, broadcast_limit).select(
            "response_id", "body"
        )
        assert sorted(bodies.collect()) == [(1, None), (2, None), (3, None)]


def test_latest_snapshot_reads_one_day_partition(spark, lake):
    lake.write_bronze(frame(spark, [make_quote(24 * day, "a") for day in range(3)]))
    (file,) = lake.read_latest_bronze().inputFiles()
    assert "/day=08/" in file


def test_join_totals_uses_aqe_skew_join_for_hot_key(spark, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(50_000).selectExpr("id", "if(id % 100 = 0, id, 1) AS key")
    with settings(spark, skew_join_conf):
        joined_df = join_totals(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.toArrow()) == 50_000
        assert "skew=true" in plan_of(joined_df)


def test_hot_key_detection_scans_cached_input_once(spark, split_keys):
    with cached(spark.range(100).selectExpr("greatest(id, 79) AS key")) as df:
        df_class = type(df)
        with mock.patch.object(
            df_class, "collect", autospec=True, side_effect=df_class.collect
        ) as mock_collect:
            assert skew.busy_keys(df, "key") == ({79: 80}, 20)

    plans = [
        call.args[0]._jdf.queryExecution().optimizedPlan()
        for call in mock_collect.call_args_list
    ]
    assert sum(plan.toString().count("InMemoryRelation") for plan in plans) == 1


@pytest.mark.parametrize(
    ("counts", "busy"),
    [
        ({}, []),
        ({None: 9}, []),
        ({"a": 9}, ["a"]),
        ({"a": 5, "b": 1}, []),
        (
            {None: 60, "": 73, "at the share": 20, "below it": 6, "few": 1},
            ["", "at the share"],
        ),
    ],
)
def test_hot_key_detection_handles_nulls_empty_strings_and_empty_input(
    spark, split_keys, counts, busy
):
    rows = [(key,) for key, count in counts.items() for _ in range(count)]
    hot_key_counts = {key: counts[key] for key in busy}
    result = skew.busy_keys(spark.createDataFrame(rows, "key string"), "key")
    assert result == (hot_key_counts, len(rows) - sum(hot_key_counts.values()))
