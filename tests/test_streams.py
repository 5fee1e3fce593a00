"""Test that streaming queries produce the same tables regardless of batching or interruptions."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from random import Random
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from marketlayers.definitions import load_sql_definitions
from marketlayers.schema import (
    BRONZE_SCHEMA,
    RESPONSE_SCHEMA,
    SNAPSHOT_COL,
    STORED_OBJECT_SCHEMA,
)
from marketlayers.sources.inputs import BRONZE_QUOTES, stream_parquet
from marketlayers.sources.table import Table
from marketlayers.streaming import (
    alerts,
    coverage,
    layers,
    statistics,
    updates,
    uploads,
)
from tests import odd_market
from tests.building import (
    list_parquet_files,
    frame,
    utc_datetime,
    make_quote,
    format_ingestion_timestamp,
    stopping_after,
    write_parquet,
)
from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql


class Inbox:
    """A landing directory used as a Parquet streaming source."""

    def __init__(self, spark, folder: Path, columns=BRONZE_SCHEMA):
        self.spark = spark
        self.folder = folder
        self.columns = columns
        self.files = 0

    def deliver(self, rows):
        self.files += 1
        write_parquet(self.folder / "_incomplete", rows, self.columns)
        (self.folder / "_incomplete").rename(self.folder / f"{self.files}.parquet")

    def stream(self):
        return stream_parquet(self.spark, str(self.folder), self.columns)


def shuffled_halves(rows):
    rows = Random(1).sample(rows, len(rows))
    return rows[::2], rows[1::2]


def run_with_interruptions(start_query, inbox, lake, batches, writes):
    """Process two batches, interrupting the second at each write and after the final write."""
    first_batch, second_batch = batches
    inbox.deliver(first_batch)
    start_query(inbox.stream(), lake).awaitTermination()
    inbox.deliver(second_batch)
    interruptions = [
        stopping_after(write_count, mid_swap=True)
        for write_count in range(1, writes + 1)
    ]
    for interruption in (*interruptions, stopping_after(writes)):
        with interruption, pytest.raises(StreamingQueryException, match="Stopped"):
            start_query(inbox.stream(), lake).awaitTermination()
    start_query(inbox.stream(), lake).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def assert_as_stated(odd_dir):
    def assert_matches_sql(stored_df, definition_name):
        expected = run_sql(load_sql_definitions()[definition_name], odd_dir)
        assert_tables_equal(stored_df.select(*expected.column_names), expected)

    return assert_matches_sql


def test_alerts_preserve_last_price_state_across_restarts(
    inbox, lake, assert_as_stated
):
    rows = odd_market.bronze_quotes()
    cutoff = format_ingestion_timestamp(24 * 20 + 6)
    batches = [r for r in rows if r[SNAPSHOT_COL] < cutoff], [
        r for r in rows if r[SNAPSHOT_COL] >= cutoff
    ]
    run_with_interruptions(alerts.start_price_alerts, inbox, lake, batches, writes=2)
    assert_as_stated(alerts.price_alerts(lake).read(), "stream_price_jump_alerts")


def test_upload_join_is_independent_of_arrival_order(
    spark, tmp_path, lake, assert_as_stated
):
    bronze = Inbox(spark, tmp_path / "bronze", BRONZE_QUOTES.columns)
    notifications = Inbox(spark, tmp_path / "notices", STORED_OBJECT_SCHEMA)
    batches_by_source = map(
        shuffled_halves, (odd_market.bronze_quotes(), odd_market.lake_objects())
    )
    for rows, objects in zip(*batches_by_source):
        bronze.deliver(rows)
        notifications.deliver(objects * 2)
        uploads.start_upload_delays(
            bronze.stream(), notifications.stream(), lake
        ).awaitTermination()
    assert_as_stated(uploads.read_upload_delays(lake), "stream_upload_delays")


def test_upload_join_matches_late_notifications_without_state_operators(
    spark, tmp_path, lake
):
    bronze = Inbox(spark, tmp_path / "bronze", BRONZE_QUOTES.columns)
    notifications = Inbox(spark, tmp_path / "notices", STORED_OBJECT_SCHEMA)
    bronze.deliver(make_quote(hour, "a", object_id=hour) for hour in (0, 23, 24 * 100))

    def start_query(notifications_df, lake):
        queries.append(
            uploads.start_upload_delays(bronze.stream(), notifications_df, lake)
        )
        return queries[-1]

    def make_batch(*hours):
        return [
            {"object_id": hour, "last_modified": utc_datetime(hour + 24 * 7)}
            for hour in hours
        ]

    queries = []
    run_with_interruptions(
        start_query,
        notifications,
        lake,
        (make_batch(0, 24 * 100), make_batch(0, 23)),
        writes=3,
    )

    assert not queries[0].lastProgress.stateOperators
    assert_rows_equal(
        uploads.read_upload_delays(lake).select("object_id"), [(0,), (23,), (2400,)]
    )


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (updates.start_hourly_candles, updates.hourly_candles),
        (coverage.start_coverage, coverage.coverage_sessions),
        (alerts.start_price_alerts, alerts.price_alerts),
    ],
)
def test_small_batch_does_not_rewrite_unrelated_partitions(inbox, lake, start, table):
    inbox.deliver(make_quote(24 * day, "a", 1.0 + day) for day in (0, 5, 60))
    start(inbox.stream(), lake).awaitTermination()
    october_files = list_parquet_files(f"{table(lake).path}/year=2025/month=10")
    files_before = list_parquet_files(table(lake).path)

    inbox.deliver([make_quote(24 * 60 + 1, "a", 500.0)])
    start(inbox.stream(), lake).awaitTermination()
    assert (
        october_files
        and october_files <= list_parquet_files(table(lake).path) != files_before
    )


def test_live_leaderboard_retains_only_recent_coins(spark, inbox, lake):
    for rows in (
        [make_quote(0, "old"), make_quote(1, "edge")],
        [make_quote(25, "new"), make_quote(0.5, "old")],
    ):
        inbox.deliver(rows)
        layers.start_live_board(inbox.stream(), lake).awaitTermination()

    state_df = spark.read.parquet(f"{lake.root}/gold/live/recent_quotes/odd")
    for stored_df in (state_df, layers.live_leaderboard_table(lake).read()):
        assert_rows_equal(stored_df.select("id"), [("edge",), ("new",)])


def test_replay_after_late_data_matches_a_fresh_replay(spark, lake):
    initial_rows = [
        make_quote(0, "a"),
        make_quote(48, "a"),
        make_quote(-999, "b"),
        make_quote(48, "b", 1.12),
        make_quote(-999, "c"),
    ]
    initial_rows += [make_quote(48, "c"), make_quote(0, "d"), make_quote(48, "d", 4.0)]
    late_rows = [
        make_quote(24, "a", 2.0),
        make_quote(24, "b", 1.06),
        make_quote(48, "c", 3.0),
    ]

    for rows in (initial_rows, initial_rows + late_rows):
        alerts.replay_history(frame(spark, rows), lake)
    stored_df = alerts.price_alerts(lake).read().select("id", "ratio")
    assert_rows_equal(stored_df, [("a", 2.0), ("a", 0.5), ("c", 3.0), ("d", 4.0)])


def test_streams_run_concurrently_without_changing_session_config(spark, inbox, lake):
    conf_before = spark.conf.getAll
    inbox.deliver([make_quote(0, "a")])
    start_functions = (
        statistics.start_market_stats,
        coverage.start_coverage,
        alerts.start_price_alerts,
    )
    queries = [
        start_query(inbox.stream(), lake, "1 second") for start_query in start_functions
    ]
    try:
        for query in queries:
            query.processAllAvailable()
        inbox.deliver([make_quote(1, "a", price=2.0)])
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    assert spark.conf.getAll == conf_before
    assert statistics.live_market_stats_table(lake).read().count() == 2
    assert_rows_equal(
        coverage.coverage_sessions(lake).read().select("snapshots"), [(2,)]
    )
    assert_rows_equal(alerts.price_alerts(lake).read().select("ratio"), [(2.0,)])


def test_late_quote_merges_two_sessions(inbox, lake):
    for hours, expected_sessions in (
        ([0, 72], [(1, False), (1, True)]),
        ([36, 72], [(3, True)]),
    ):
        inbox.deliver(make_quote(hour, "a") for hour in hours)
        coverage.start_coverage(inbox.stream(), lake).awaitTermination()
        stored_df = coverage.coverage_sessions(lake).read()
        assert_rows_equal(stored_df.select("snapshots", "is_open"), expected_sessions)


def test_correction_in_a_later_batch_can_increase_candle_low(inbox, lake):
    first_batch = [
        make_quote(0, "a", 1.0),
        make_quote(0.5, "a", 5.0),
        make_quote(3, "a", last_updated=format_ingestion_timestamp(0)),
    ]
    second_batch = [
        make_quote(2, "a", 4.0, last_updated=format_ingestion_timestamp(0)),
        make_quote(2, "a", last_updated="soon"),
    ]
    run_with_interruptions(
        updates.start_hourly_candles, inbox, lake, (first_batch, second_batch), writes=1
    )

    expected_candle = ("a", datetime(2025, 10, 6), 4.0, 5.0, 4.0, 5.0, 2)
    assert_rows_equal(updates.hourly_candles(lake).read(), [expected_candle])
    reasons_df = updates.rejected_quotes(lake).read().select("reason")
    assert_rows_equal(reasons_df, [("too_late",), ("no_update_time",)])


def test_candles_scan_each_batch_once_without_rereading_its_updates(inbox, lake):
    for hours in ([0, 0.5, 1], [48, 49]):
        inbox.deliver(
            [
                *(make_quote(hour, "a") for hour in hours),
                make_quote(0, "b", last_updated="soon"),
            ]
        )
        with mock.patch.object(
            Table, "read", autospec=True, side_effect=Table.read
        ) as read_spy:
            query = updates.start_hourly_candles(inbox.stream(), lake)
            query.awaitTermination()

        assert query.lastProgress.numInputRows == len(hours) + 1
        update_reads = [
            call
            for call in read_spy.call_args_list
            if call.args[0].path.endswith("/updates")
        ]
        # From the second batch on, the insert reads the table to check for existing keys.
        assert len(update_reads) == query.lastProgress.batchId
    assert_rows_equal(
        updates.hourly_candles(lake).read().select("updates"), [(2,), (1,), (1,), (1,)]
    )


def test_candles_handle_null_duplicate_and_invalid_quotes(inbox, lake):
    undated_quote = make_quote(
        0, "a", 3.0, last_updated=None, symbol=None, total_volume=float("nan")
    )
    invalid_rows = [
        make_quote(0, None),
        make_quote(0, "a", None),
        make_quote(0, "a", float("nan")),
    ]
    first_batch = [
        make_quote(0, "a", 1.0),
        make_quote(0, "a", 1.0),
        make_quote(0, "a", 2.0),
        make_quote(0, ""),
    ]
    second_batch = [
        make_quote(0, "a", 1.5),
        make_quote(0.5, "a", 4.0),
        make_quote(24, "a"),
    ]
    for rows in (
        [undated_quote, undated_quote],
        first_batch + invalid_rows,
        [],
        invalid_rows,
        [*second_batch, undated_quote],
    ):
        inbox.deliver(rows)
        updates.start_hourly_candles(inbox.stream(), lake).awaitTermination()

    assert_rows_equal(
        updates.hourly_candles(lake).read(),
        [
            ("a", datetime(2025, 10, 6), 2.0, 4.0, 2.0, 4.0, 2),
            ("a", datetime(2025, 10, 7), 1.0, 1.0, 1.0, 1.0, 1),
            ("", datetime(2025, 10, 6), 1.0, 1.0, 1.0, 1.0, 1),
        ],
    )
    bronze_values = [
        {**undated_quote, "total_volume": None}.get(name)
        for name in BRONZE_SCHEMA.names
    ]
    expected_rejects = [
        (*bronze_values, "no_update_time", batch_id) for batch_id in (0, 0, 4)
    ]
    assert_rows_equal(updates.rejected_quotes(lake).read(), expected_rejects)


def test_alerts_handle_a_skewed_key_with_null_duplicate_and_invalid_quotes(
    inbox, lake, split_keys
):
    invalid_rows = [
        make_quote(1, None),
        make_quote(1, "a", None),
        make_quote(1, "a", float("nan")),
    ]
    first_batch = [
        *(make_quote(hour, "a") for hour in range(10)),
        make_quote(9, "a", 2.0),
        make_quote(0, ""),
    ]
    second_batch = [
        *(make_quote(hour, "a") for hour in range(10, 20)),
        make_quote(10, "", 3.0),
    ]
    for rows in (invalid_rows, first_batch * 2 + invalid_rows, [], second_batch * 2):
        inbox.deliver(rows)
        alerts.start_price_alerts(inbox.stream(), lake).awaitTermination()

    stored_df = alerts.price_alerts(lake).read().select("id", "ratio")
    assert_rows_equal(stored_df, [("a", 2.0), ("a", 0.5), ("", 3.0)])
