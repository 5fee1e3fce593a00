"""Test that reports built from stored daily closes match a full recomputation."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from marketlayers.catalog import QUERIES
from marketlayers.cli import main
from marketlayers.definitions import load_sql_definitions
from marketlayers.plans.daily_reports import (
    DAILY_REPORTS,
    publish_reports,
    store_closes,
)
from marketlayers.plans.late_quotes import merge_into_silver
from marketlayers.schema import DELIVERY_SCHEMA, SNAPSHOT_COL
from marketlayers.sources.inputs import BRONZE_QUOTES
from marketlayers.sources.lake import Lake
from tests.building import (
    list_parquet_files,
    make_delivery,
    frame,
    utc_datetime,
    make_quote,
    format_ingestion_timestamp,
)
from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql


@pytest.fixture(scope="module")
def closed_lake(spark, odd_dir, tmp_path_factory):
    """Return a lake with the edge-case dataset's daily closes, written in two runs split mid-day."""
    lake = Lake(spark, tmp_path_factory.mktemp("lake"))
    bronze_df = BRONZE_QUOTES.read(spark, odd_dir)
    cutoff = utc_datetime(24 * 20 + 6)
    store_closes(
        bronze_df.filter(col(SNAPSHOT_COL) < format_ingestion_timestamp(cutoff)), lake
    )
    store_closes(bronze_df, lake, since=cutoff.date())
    return lake


@pytest.mark.parametrize("name", DAILY_REPORTS)
def test_published_report_matches_full_recomputation(spark, closed_lake, odd_dir, name):
    report_table = publish_reports(closed_lake, [name])[name]
    sql = load_sql_definitions().get(name)
    expected = run_sql(sql, odd_dir) if sql else QUERIES[name](spark, odd_dir)
    assert_tables_equal(report_table.read(), expected)


def test_closes_reflect_late_quotes_without_rewriting_earlier_partitions(spark, lake):
    bronze_df = frame(
        spark,
        [
            make_quote(1, "a"),
            make_quote(25, "a", 2.0),
            make_quote(26, "a"),
            make_quote(49, "a"),
        ],
    )
    since = date(2025, 10, 7)
    closes_table = store_closes(bronze_df, lake, since)
    first_day_files = list_parquet_files(
        f"{closes_table.path}/year=2025/month=10/day=06"
    )

    retractions = [
        make_delivery(hour, 99, make_quote(hour, "a", price=None)) for hour in (26, 49)
    ]
    merge_into_silver(frame(spark, retractions, DELIVERY_SCHEMA), lake)
    store_closes(bronze_df, lake, since)

    closes_df = closes_table.read().select(SNAPSHOT_COL, "current_price")
    assert_rows_equal(
        closes_df,
        [(format_ingestion_timestamp(1), 1.0), (format_ingestion_timestamp(25), 2.0)],
    )
    assert first_day_files and first_day_files <= list_parquet_files(closes_table.path)


def test_empty_report_overwrites_previous_output(spark, lake):
    for price, expected_count in ((2.0, 1), (None, 0)):
        lake.write_bronze(
            frame(spark, [make_quote(1, "a"), make_quote(25, "a", price)])
        )
        assert (
            main(["report", "--lake", lake.root, "--only", "market_cap_attribution"])
            == 0
        )
        assert (
            spark.read.parquet(f"{lake.root}/reports/market_cap_attribution").count()
            == expected_count
        )


def test_rerunning_latest_day_preserves_closes_of_other_days(spark, lake):
    first_day, second_day = (
        [make_quote(hour, coin_id) for coin_id in "abc"] for hour in (1, 25)
    )
    store_closes(frame(spark, first_day + second_day), lake)

    for price in (2.0, 3.0):
        late_quotes = [make_quote(1, "a", price), make_quote(49, "only late", price)]
        deliveries = (
            make_delivery(int(10 * price) + i, 99 + price, row)
            for i, row in enumerate(late_quotes)
        )
        merge_into_silver(frame(spark, deliveries, DELIVERY_SCHEMA), lake)
        closes_df = (
            store_closes(frame(spark, second_day), lake)
            .read()
            .select("id", "current_price")
        )
        assert_rows_equal(
            closes_df,
            [*[(coin_id, 1.0) for coin_id in "abc"] * 2, ("only late", price)],
        )
