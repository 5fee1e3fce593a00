"""End-to-end CLI tests, from saved responses to dashboard output."""

from __future__ import annotations

import json
import os

from marketlayers.catalog import QUERIES
from marketlayers.cli import main
from marketlayers.schema import (
    BRONZE_SCHEMA,
    DELIVERY_SCHEMA,
    LONG,
    RESPONSE_SCHEMA,
    SNAPSHOT_COL,
    STRING,
    SUMMARY_SCHEMA,
    build_schema,
)
from marketlayers.streaming.layers import live_leaderboard_table
from tests.building import (
    coin,
    make_delivery,
    utc_datetime,
    make_quote,
    make_response,
    format_ingestion_timestamp,
    write_parquet,
)
from tests.comparing import assert_rows_equal, collect_rows


def run(*args):
    return main([str(arg) for arg in args])


def test_refresh_merge_and_dashboard(lake, tmp_path, capsys):
    responses_path = tmp_path / "responses.parquet"
    deliveries_path = tmp_path / "late.parquet"
    write_parquet(
        responses_path,
        [make_response(1, 1, [coin("btc", 1234.5), coin("eth", 2.0)])],
        RESPONSE_SCHEMA,
    )
    write_parquet(
        deliveries_path,
        [make_delivery(1, 9, make_quote(1, "eth", 77.0))],
        DELIVERY_SCHEMA,
    )

    assert run("refresh", "--lake", lake.root, "--responses", responses_path) == 0
    assert run("merge-late", "--lake", lake.root, "--deliveries", deliveries_path) == 0
    assert run("dashboard", "--lake", lake.root) == 0

    assert "|$1,234.50|   $77.00|  2 / 2|" in capsys.readouterr().out
    assert lake.market_stats.read().count() == 1


def test_ingest_uses_payload_mtime_as_snapshot_timestamp(lake, tmp_path):
    payload_path = tmp_path / "payload.json"
    payload_path.write_text(json.dumps([coin("btc")], indent=2))
    os.utime(payload_path, (utc_datetime(3).timestamp(),) * 2)

    for _ in range(2):
        assert run("ingest", "--lake", lake.root, "--payloads", payload_path) == 0
    assert collect_rows(lake.bronze.read(), SNAPSHOT_COL, "id") == [
        (format_ingestion_timestamp(3), "btc")
    ]


def test_streams_can_be_chained(lake, tmp_path):
    write_parquet(
        tmp_path / "inbox/1.parquet",
        [make_response(1, 1, [coin("btc")])],
        RESPONSE_SCHEMA,
    )

    assert (
        run("stream", "ingest", "--lake", lake.root, "--source", tmp_path / "inbox")
        == 0
    )
    assert (
        run("stream", "top20", "--lake", lake.root, "--source", lake.bronze.path) == 0
    )
    assert collect_rows(live_leaderboard_table(lake).read(), "position", "symbol") == [
        (1, "BTC")
    ]


def test_transform_and_catch_up_read_external_bronze(lake, tmp_path):
    bronze_dir = tmp_path / "bronze"
    write_parquet(
        bronze_dir / "year=2025/month=10/day=06/coins.parquet",
        [make_quote(1, "a"), make_quote(2, "a")],
    )

    assert run("transform", "--lake", lake.root, "--bronze", bronze_dir) == 0
    assert collect_rows(lake.market_stats.read(), SNAPSHOT_COL) == [
        (format_ingestion_timestamp(2),)
    ]
    assert run("catch-up", "--lake", lake.root, "--bronze", bronze_dir) == 0
    assert lake.market_stats.read().count() == 2


def test_compacting_external_bronze_preserves_columns_and_values(spark, lake, tmp_path):
    typed_schema = build_schema(BRONZE_SCHEMA, object_id=LONG)
    text_schema = build_schema(BRONZE_SCHEMA, market_cap=STRING, note=STRING)
    write_parquet(
        tmp_path / "bronze/1.parquet",
        [make_quote(1, "a", cap=2**62 + 1, object_id=7)],
        typed_schema,
    )
    write_parquet(
        tmp_path / "bronze/2.parquet",
        [make_quote(2, "b", cap="n/a", note="odd")],
        text_schema,
    )

    assert run("compact", "--lake", lake.root, "--bronze", tmp_path / "bronze") == 0
    compacted_df = spark.read.parquet(f"{lake.root}/bronze_compacted")
    assert_rows_equal(
        compacted_df.select("current_price", "market_cap", "object_id", "note"),
        [(1.0, "4611686018427387905", 7, None), (1.0, "n/a", None, "odd")],
    )


def test_dashboard_reads_latest_external_gold(spark, tmp_path, capsys):
    gold_files = {
        "day=06/top20/z.parquet": (9_000, [coin("BTC", 1.0)]),
        "day=07/top20/z.parquet": (1_000, [coin("BTC", 2.0)]),
        "day=07/top20/a.parquet": (
            2_000,
            [coin("ETH", 3.0, 10**9), coin("BTC", 4.0, 5 * 10**9)],
        ),
        "day=08/market_stats/a.parquet": (9_000, []),
    }
    for name, (mtime, rows) in gold_files.items():
        write_parquet(
            path := tmp_path / "gold/year=2025/month=10" / name, rows, SUMMARY_SCHEMA
        )
        os.utime(path, (mtime, mtime))

    assert run("dashboard", "--gold", tmp_path / "gold") == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert (
        "|$4.00|$3.00|2/2|1.00%|" in output
        and "|market_cap_billions|1|Btc|5.0|" in output
    )
    assert "|Btc|BTC|$4.0000|$5,000,000,000|1.00%|\n|Eth|ETH|" in output


def test_failure_logs_error_and_returns_nonzero_exit_code(lake, caplog):
    assert run("transform", "--lake", lake.root) == 1
    assert "ingest responses first" in caplog.text


def test_lists_queries_and_writes_query_output(spark, sample_dir, tmp_path, capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )

    assert run("query", "preview", "--data", sample_dir, "--out", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
