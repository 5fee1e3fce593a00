"""Test batch jobs against a persistent lake: reruns, interruptions, failures and late-arriving data."""

from __future__ import annotations

import logging
import math
from unittest import mock

import pytest

from marketlayers.plans import inventory
from marketlayers.plans.catch_up import PendingCounts, catch_up
from marketlayers.plans.compaction import (
    CompactionMismatchError,
    compact,
    summarise_compaction,
)
from marketlayers.plans.current_quotes import (
    current_quotes_table,
    bootstrap_current_quotes,
    upsert_quotes,
)
from marketlayers.plans.dashboard import Dashboard
from marketlayers.plans.ingest import IngestReport, ingest
from marketlayers.plans.late_quotes import merge_into_silver, restate_gold
from marketlayers.plans.quarantine import quarantine_quotes, quarantine_responses
from marketlayers.plans.queries import transform_latest_bronze
from marketlayers.plans.refresh import StepFailedError, refresh_layers
from marketlayers.plans.transform import (
    RowCounts,
    find_last_uploaded_snapshot,
    profile_bronze,
    store_silver,
    transform,
    transform_snapshot,
)
from marketlayers.schema import (
    DELIVERY_SCHEMA,
    RESPONSE_SCHEMA,
    SNAPSHOT_COL,
    STORED_OBJECT_SCHEMA,
    MissingColumnsError,
)
from marketlayers.sources.inputs import BRONZE_QUOTES
from marketlayers.sources.lake import Lake, NoBronzeError
from marketlayers.sources.table import Table
from tests.building import (
    Stopped,
    coin,
    list_parquet_files,
    make_delivery,
    frame,
    utc_datetime,
    make_quote,
    make_response,
    format_ingestion_timestamp,
    stopping_after,
    write_parquet,
)
from tests.comparing import assert_rows_equal, assert_tables_equal, collect_rows

HISTORY = [
    *(make_quote(1, f"c{cap}", cap=cap) for cap in range(25)),
    make_quote(2, "a"),
    make_quote(2, "a"),
    make_quote(25, "a", price=None),
    make_quote(49, None),
]

# Synthetic responses: two valid ones with the same timestamp, a duplicate, and two failures.
RESPONSES = [
    make_response(1, 1, [coin("a"), coin("b", price=0)]),
    make_response(2, 1, [coin("a", price=None)]),
    make_response(2, 1, [coin("a", price=None)]),
    make_response(3, 2, [coin("a")], status=500),
    make_response(4, 3, '[{"id": "a"}, {"id'),
]


def assert_layers_equal(actual_lake, expected_lake):
    for layer in ("silver", "top20", "market_stats"):
        layer_dfs = (
            getattr(lake, layer).read() for lake in (actual_lake, expected_lake)
        )
        assert_tables_equal(*(df.drop("silver_processed_at") for df in layer_dfs))


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Return a reference lake built by transforming HISTORY in one uninterrupted run."""
    lake = Lake(spark, tmp_path_factory.mktemp("finished"))
    assert transform(frame(spark, HISTORY), lake) == RowCounts(29, 28)
    return lake


def test_ingest_preserves_earlier_snapshots_and_skips_duplicates(spark, lake):
    ingest(
        frame(
            spark, [make_response(9, 0, [coin("z")]), *RESPONSES[2:4]], RESPONSE_SCHEMA
        ),
        lake,
    )
    report = ingest(frame(spark, RESPONSES, RESPONSE_SCHEMA), lake)

    assert report == IngestReport(
        lake.bronze.path, 2, 3, {"bad_status": 1, "malformed_json": 1}
    )
    assert_rows_equal(
        lake.bronze.read().select("response_id"), [(9,), (1,), (1,), (2,)]
    )
    failed_df = lake.failed_responses.read().select("response_id", "body")
    assert_rows_equal(
        failed_df, [(row["response_id"], row["body"]) for row in RESPONSES[3:]]
    )


def test_repeated_refresh_leaves_files_unchanged(spark, lake):
    steps = refresh_layers(frame(spark, RESPONSES, RESPONSE_SCHEMA), lake)
    files = list_parquet_files(lake.root)
    refresh_layers(frame(spark, RESPONSES, RESPONSE_SCHEMA), lake)

    assert [(step.name, step.succeeded) for step in steps] == [
        ("ingest", 1),
        ("transform", 1),
    ]
    assert list_parquet_files(lake.root) == files
    summary_df = inventory.summarise_by_snapshot(lake)
    assert_rows_equal(
        summary_df.select("response_id", "bronze_rows", "total_coins"),
        [(1, 2, 1), (2, 1, 0)],
    )


def test_failed_step_aborts_refresh(spark, lake):
    with stopping_after(2), pytest.raises(StepFailedError) as exc_info:
        refresh_layers(frame(spark, RESPONSES, RESPONSE_SCHEMA), lake)

    assert [(step.name, step.succeeded) for step in exc_info.value.steps] == [
        ("ingest", False)
    ]
    assert lake.bronze.exists() and not lake.silver.exists()


@pytest.mark.parametrize("recent", [1, 100])
def test_finds_snapshot_of_latest_non_empty_upload(spark, recent):
    uploads = [
        ("bronze/b", 5),
        ("bronze/a", 5),
        ("bronze/c", 4),
        ("bronze/empty", 9),
        ("other", 9),
    ]
    objects_df = frame(
        spark,
        (
            {
                "object_id": object_id,
                "object_key": key,
                "last_modified": utc_datetime(hour),
            }
            for object_id, (key, hour) in enumerate(uploads)
        ),
        STORED_OBJECT_SCHEMA,
    )
    object_snapshots = [(0, 3), (1, 1), (1, 2), (2, 4), (4, 8)]
    bronze_df = frame(
        spark,
        (
            make_quote(hour, "a", object_id=object_id)
            for object_id, hour in object_snapshots
        ),
        BRONZE_QUOTES.columns,
    )

    assert find_last_uploaded_snapshot(
        bronze_df, objects_df, recent
    ) == format_ingestion_timestamp(2)
    with pytest.raises(NoBronzeError):
        find_last_uploaded_snapshot(bronze_df.limit(0), objects_df, recent)


def test_reprocessing_snapshot_overwrites_only_its_output(spark, lake, finished):
    transform(frame(spark, [*HISTORY, make_quote(1, "withdrawn", cap=999)]), lake)
    report = transform_snapshot(
        frame(spark, HISTORY), format_ingestion_timestamp(1), lake
    )

    assert report.counts == RowCounts(25, 25)
    assert [row.market_cap for row in report.bronze_preview] == [24, 23, 22, 21, 20]
    assert [row.position for row in report.top_preview] == [1, 2, 3, 4, 5]
    assert_layers_equal(lake, finished)


def test_transform_latest_bronze_excludes_other_snapshots(spark, lake, odd_dir):
    transform(frame(spark, [make_quote(-500, "older")]), lake)
    actual_df = transform_latest_bronze(spark, odd_dir, lake.root)
    assert_tables_equal(actual_df, transform_latest_bronze(spark, odd_dir))


def test_transform_writes_nothing_on_invalid_input(spark, lake):
    with pytest.raises(MissingColumnsError, match="name"):
        transform(frame(spark, HISTORY).drop("name"), lake)
    with pytest.raises(NoBronzeError):
        transform_snapshot(frame(spark, HISTORY), format_ingestion_timestamp(999), lake)
    assert not list_parquet_files(lake.root)


@pytest.mark.parametrize("by_day", [True, False])
def test_silver_is_shuffled_only_if_bronze_is_not_clustered_by_day(
    spark, lake, tmp_path, by_day
):
    for file_index in range(4):
        rows = [
            make_quote(24 * (file_index if by_day else i) + file_index, f"c{i}")
            for i in range(4)
        ]
        write_parquet(tmp_path / f"bronze/{file_index}.parquet", rows)
    bronze_df = spark.read.parquet(str(tmp_path / "bronze"))

    assert profile_bronze(bronze_df) == (RowCounts(16, 16), by_day)
    store_silver(bronze_df, lake)
    assert (len(list_parquet_files(lake.root)), lake.silver.read().count()) == (4, 16)


@pytest.mark.parametrize(
    ("writes", "left"), [(1, (0, 3, 4)), (2, (0, 0, 4)), (3, (0, 0, 0))]
)
def test_interrupted_catch_up_resumes_without_reprocessing(
    spark, lake, finished, writes, left
):
    with stopping_after(writes), pytest.raises(Stopped):
        catch_up(frame(spark, HISTORY), lake)
    committed_files = list_parquet_files(lake.root)

    assert catch_up(frame(spark, HISTORY), lake) == PendingCounts(*left)
    assert committed_files <= list_parquet_files(lake.root)
    assert_layers_equal(lake, finished)


@pytest.mark.parametrize("writes", [1, 3])
def test_snapshot_with_new_rows_is_reprocessed_despite_interruption(
    spark, lake, finished, writes
):
    catch_up(frame(spark, [row for row in HISTORY if row["id"] != "c24"]), lake)
    with stopping_after(writes), pytest.raises(Stopped):
        catch_up(frame(spark, HISTORY), lake)

    assert catch_up(frame(spark, HISTORY), lake).market_stats == 1
    assert_layers_equal(lake, finished)


def test_catch_up_rebuilds_partition_lost_in_interrupted_overwrite(
    spark, lake, finished
):
    catch_up(frame(spark, HISTORY), lake)
    with stopping_after(1, mid_swap=True), pytest.raises(Stopped):
        transform_snapshot(frame(spark, HISTORY), format_ingestion_timestamp(2), lake)

    assert catch_up(frame(spark, HISTORY), lake) == PendingCounts(2, 2, 2)
    assert_layers_equal(lake, finished)


def test_catch_up_preserves_snapshots_absent_from_input(spark, lake, finished):
    catch_up(frame(spark, HISTORY[:25]), lake)
    assert catch_up(frame(spark, HISTORY[25:]), lake) == PendingCounts(2, 2, 3)
    assert_layers_equal(lake, finished)


def test_stale_deliveries_and_reruns_do_not_revert_merge(spark, lake):
    rows = [
        make_quote(1, "a"),
        make_quote(1, "a"),
        make_quote(1, "b", None),
        make_quote(1, None),
        make_quote(25, "c"),
    ]
    newer_deliveries = [
        make_delivery(1, 60, make_quote(1, "a", 2.0)),
        make_delivery(2, 60, make_quote(1, "b", 3.0)),
        make_delivery(3, 60, make_quote(25, "c", math.nan)),
        make_delivery(4, 60, make_quote(1, None, 9.0)),
    ]
    stale_deliveries = [
        make_delivery(5, 50, make_quote(1, "a", 7.0)),
        make_delivery(6, 50, make_quote(25, "c", 7.0)),
    ]
    expected = [("a", 2.0, 1), ("b", 3.0, 2), (None, 1.0, None)]

    store_silver(frame(spark, rows), lake)
    for step in (
        lambda: merge_into_silver(
            frame(spark, newer_deliveries, DELIVERY_SCHEMA), lake
        ),
        lambda: merge_into_silver(
            frame(spark, stale_deliveries + newer_deliveries[:1], DELIVERY_SCHEMA), lake
        ),
        lambda: store_silver(frame(spark, rows), lake),
    ):
        step()
        assert_rows_equal(
            lake.silver.read().select("id", "current_price", "delivery_id"), expected
        )


def test_revisions_do_not_rewrite_base_files_until_compacted(spark, lake):
    store_silver(
        frame(spark, [make_quote(1, "a"), make_quote(1, "b"), make_quote(25, "c")]),
        lake,
    )
    base_files = list_parquet_files(lake.silver.path)
    late_deliveries = [
        make_delivery(1, 60, make_quote(1, "a", 2.0)),
        make_delivery(2, 60, make_quote(25, "c", None)),
    ]

    merge_into_silver(frame(spark, late_deliveries, DELIVERY_SCHEMA), lake)
    files_after_merge = list_parquet_files(lake.root)
    merge_into_silver(frame(spark, late_deliveries, DELIVERY_SCHEMA), lake)
    assert (
        list_parquet_files(lake.silver.path) == base_files
        and list_parquet_files(lake.root) == files_after_merge
    )

    with stopping_after(1), pytest.raises(Stopped):
        lake.silver.fold()
    lake.silver.fold()
    assert lake.silver.revisions.read().isEmpty()
    for silver_df in (lake.silver.read(), spark.read.parquet(lake.silver.path)):
        assert_rows_equal(
            silver_df.select("id", "current_price"), [("a", 2.0), ("b", 1.0)]
        )


@pytest.mark.parametrize("writes", [1, 2])
def test_catch_up_completes_interrupted_merge(spark, lake, writes):
    bronze_df = frame(spark, [make_quote(1, "a"), make_quote(2, "a")])
    late_deliveries = [
        make_delivery(1, 60, make_quote(1, "a", 7.0)),
        make_delivery(2, 60, make_quote(49, "a", 8.0)),
    ]
    catch_up(bronze_df, lake)
    with stopping_after(writes), pytest.raises(Stopped):
        merge_into_silver(frame(spark, late_deliveries, DELIVERY_SCHEMA), lake)

    assert catch_up(bronze_df, lake) == PendingCounts(0, 2, 2)
    assert catch_up(bronze_df, lake) == PendingCounts(0, 0, 0)
    expected_prices = [
        (format_ingestion_timestamp(1), 7.0),
        (format_ingestion_timestamp(2), 1.0),
        (format_ingestion_timestamp(49), 8.0),
    ]
    assert_rows_equal(
        lake.silver.read().select(SNAPSHOT_COL, "current_price"), expected_prices
    )
    assert_rows_equal(
        lake.top20.read().select(SNAPSHOT_COL, "current_price"), expected_prices
    )
    assert_rows_equal(
        lake.market_stats.read().select(SNAPSHOT_COL, "highest_price"), expected_prices
    )


def test_interrupted_upsert_does_not_lose_current_quotes(spark, lake):
    bootstrap_current_quotes(
        frame(spark, (make_quote(5, f"c{i}") for i in range(100))), lake
    )
    with stopping_after(2, mid_swap=True), pytest.raises(Stopped):
        upsert_quotes(frame(spark, [make_quote(6, "c0", 2.0)]), lake)

    upsert_quotes(frame(spark, [make_quote(7, "c0", 3.0)]), lake)
    assert_rows_equal(
        current_quotes_table(lake).read().groupBy("current_price").count(),
        [(1.0, 99), (3.0, 1)],
    )


def test_restating_gold_replaces_removes_and_adds_snapshots(spark, lake):
    bronze_df = frame(
        spark, [make_quote(1, "a"), make_quote(2, "a"), make_quote(25, "a")]
    )
    revised_quotes = [
        make_quote(1, "b", cap=500),
        make_quote(25, "a", price=-1.0),
        make_quote(49, "c"),
    ]
    deliveries_df = frame(
        spark,
        (make_delivery(i, 60, row) for i, row in enumerate(revised_quotes)),
        DELIVERY_SCHEMA,
    )

    transform(bronze_df, lake)
    for _ in range(2):
        report_df = restate_gold(deliveries_df, bronze_df, lake)
        assert_rows_equal(
            report_df.select(
                SNAPSHOT_COL, "total_market_cap", "previous_total_market_cap"
            ),
            [
                (format_ingestion_timestamp(1), 600, 100),
                (format_ingestion_timestamp(25), None, 100),
                (format_ingestion_timestamp(49), 100, None),
            ],
        )
        assert_rows_equal(
            lake.top20.read().select(SNAPSHOT_COL, "position", "symbol"),
            [
                (format_ingestion_timestamp(1), 1, "B"),
                (format_ingestion_timestamp(1), 2, "A"),
                (format_ingestion_timestamp(2), 1, "A"),
                (format_ingestion_timestamp(49), 1, "C"),
            ],
        )
        assert lake.market_stats.read().count() == 4


def test_upsert_ignores_stale_quotes(spark, lake):
    bootstrap_current_quotes(
        frame(spark, [make_quote(5, "a"), make_quote(5, "b")]), lake
    )
    newer_quotes = [
        make_quote(6, "a", 2.0),
        make_quote(5, "b"),
        make_quote(6, "c", 3.0),
    ]
    for rows in (
        newer_quotes,
        [make_quote(4, coin_id, 9.0) for coin_id in "abc"],
        newer_quotes,
    ):
        upsert_quotes(frame(spark, rows), lake)
        assert_rows_equal(
            current_quotes_table(lake).read().select("id", "current_price", "outcome"),
            [("a", 2.0, "updated"), ("b", 1.0, "kept"), ("c", 3.0, "inserted")],
        )


def test_quarantine_is_idempotent(spark, lake):
    for _ in range(2):
        assert quarantine_quotes(frame(spark, HISTORY * 2), lake).read().count() == 2
        assert (
            quarantine_responses(frame(spark, RESPONSES * 2, RESPONSE_SCHEMA), lake)
            .read()
            .count()
            == 2
        )


def test_compaction_preserves_rows_and_splits_only_large_partitions(spark, lake):
    bronze_df = frame(spark, [*HISTORY, make_quote(49, "b", math.nan)])
    compact(bronze_df, lake, rows_per_file=10)
    table = compact(bronze_df, lake, rows_per_file=10)
    assert_tables_equal(table.read(), bronze_df)

    with_object_id_df = frame(spark, HISTORY, BRONZE_QUOTES.columns)
    summary_df = summarise_compaction(
        compact(with_object_id_df, lake, rows_per_file=10)
    ).orderBy("day")
    (large_day_file_count,), *small_day_file_counts = collect_rows(
        summary_df, "files_written"
    )
    assert large_day_file_count > 1 and small_day_file_counts == [(1,), (1,)]


def test_compaction_error_lists_mismatched_days(spark, lake):
    bronze_df = frame(spark, HISTORY)
    # Simulate corrupted output by changing one value on the last day.
    corrupted_df = frame(spark, [*HISTORY[:-1], make_quote(49, None, price=1.5)])
    with mock.patch.object(Table, "read", return_value=corrupted_df):
        with pytest.raises(CompactionMismatchError, match="on 2025-10-08$"):
            compact(bronze_df, lake)


def test_dashboard_reports_missing_gold(lake, caplog):
    with caplog.at_level(logging.WARNING):
        dashboard = Dashboard.load(lake)

    assert not dashboard.has_gold and "no gold" in caplog.text
    assert dashboard.table().isEmpty() and dashboard.charts().isEmpty()
    assert collect_rows(dashboard.headline()) == [(None, None, "0 / 0", None)]
