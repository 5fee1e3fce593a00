"""Tests that audits detect mismatches missed by row counts and repairs rebuild only affected days."""

from __future__ import annotations

from datetime import date

import pytest

from marketlayers.cli import main
from marketlayers.plans.audit import audit_layers, find_inconsistent_days, rebuild_days
from marketlayers.plans.late_quotes import merge_into_silver
from marketlayers.plans.transform import transform
from marketlayers.schema import CHANGE_24H, DELIVERY_SCHEMA
from tests.building import list_parquet_files, make_delivery, frame, make_quote
from tests.comparing import assert_rows_equal

FIRST, SECOND, THIRD, FOURTH = (date(2025, 10, day) for day in (6, 7, 8, 9))

HISTORY = [
    *(make_quote(1, f"c{cap}", cap=cap) for cap in range(25)),
    make_quote(25, "a"),
    make_quote(49, "a", price=None),
    make_quote(50, None),
]


@pytest.fixture
def bronze(spark, lake):
    lake.write_bronze(frame(spark, HISTORY))
    transform(lake.bronze.read(), lake)
    return lake.bronze.read()


def merge(lake, *revised_quotes):
    rows = (
        make_delivery(delivery_id, 99, row)
        for delivery_id, row in enumerate(revised_quotes)
    )
    merge_into_silver(frame(lake.spark, rows, DELIVERY_SCHEMA), lake)


def test_detects_and_rebuilds_stale_gold_partitions(lake, bronze):
    mean_only_update = make_quote(1, "c0", cap=0, **{CHANGE_24H: 5.0})
    merge(lake, mean_only_update, make_quote(25, "a", 2.0), make_quote(73, "only-late"))
    unaffected_files = {
        file for file in list_parquet_files(lake.root) if "day=08" in file.parts
    }

    assert_rows_equal(
        audit_layers(bronze, lake).filter("NOT is_intact").drop("is_intact"),
        [
            (FIRST, "market_stats", 1, 1),
            (SECOND, "top20", 1, 1),
            (SECOND, "market_stats", 1, 1),
            (FOURTH, "top20", 1, 0),
            (FOURTH, "market_stats", 1, 0),
        ],
    )
    assert find_inconsistent_days(bronze, lake, since=THIRD) == [FOURTH]

    rebuild_days(bronze, lake, [FIRST, SECOND, FOURTH])
    assert find_inconsistent_days(bronze, lake) == []
    assert unaffected_files <= list_parquet_files(lake.root)


def test_orphaned_snapshot_is_reported_but_not_deleted(spark, lake, bronze):
    transform(frame(spark, [make_quote(26, "orphan")]), lake)

    assert main(["audit", "--lake", lake.root, "--repair"]) == 1
    assert lake.silver.read().filter("id = 'orphan'").count() == 1


def test_cli_exits_nonzero_until_repaired(lake, bronze, caplog):
    merge(lake, make_quote(25, "a", 2.0))

    assert main(["audit", "--lake", lake.root, "--since", "2025-10-07"]) == 1
    assert "top20 differs on 2025-10-07" in caplog.text
    assert main(["audit", "--lake", lake.root, "--repair"]) == 0
