"""Test table storage and reads of directories written by external tools."""

from __future__ import annotations

import os
from pathlib import Path
from unittest import mock

import pytest

from marketlayers.plans.transform import transform
from marketlayers.runtime import CHECKPOINT_SETTING, get_checkpoint_dir
from marketlayers.schema import (
    BRONZE_SCHEMA,
    CHANGE_7D,
    LONG,
    SNAPSHOT_COL,
    STRING,
    TIMESTAMP,
    build_schema,
)
from marketlayers.sources import files
from marketlayers.sources.lake import NoBronzeError
from marketlayers.sources.table import OWNER_MARKER, ForeignTableError, Table
from tests.building import (
    Stopped,
    list_parquet_files,
    frame,
    make_quote,
    format_ingestion_timestamp,
    stopping_after,
    write_parquet,
)
from tests.comparing import assert_rows_equal, collect_rows


def test_unwritten_table_reads_as_empty(lake):
    assert not lake.silver.exists()
    assert lake.silver.read().schema == lake.silver.schema
    assert lake.silver.read().isEmpty()
    assert lake.read_latest_gold() is None
    with pytest.raises(NoBronzeError):
        lake.read_latest_bronze()


def test_snapshots_are_partitioned_by_day_and_overwritten_individually(spark, lake):
    lake.write_bronze(
        frame(spark, [make_quote(1, "a"), make_quote(2, "b"), make_quote(24, "c")])
    )
    next_day_files = list_parquet_files(f"{lake.bronze.path}/year=2025/month=10/day=07")
    lake.write_bronze(frame(spark, [make_quote(2, "x"), make_quote(2, "x")]))

    stored_df = files.read_layer(spark, lake.bronze.path).select("id", "day")
    assert_rows_equal(stored_df, [("a", "06"), ("x", "06"), ("x", "06"), ("c", "07")])
    assert len(next_day_files) == 1 and next_day_files <= list_parquet_files(
        lake.bronze.path
    )


def test_backfilled_snapshot_is_appended_without_becoming_the_latest(spark, lake):
    lake.write_bronze(frame(spark, [make_quote(5, "new")]))
    files_before = list_parquet_files(lake.root)
    lake.write_bronze(frame(spark, [make_quote(1, "old")]))

    assert files_before < list_parquet_files(lake.root)
    assert collect_rows(lake.read_latest_bronze(), "id") == [("new",)]


def test_last_row_of_a_partition_can_be_deleted(spark, lake):
    lake.write_bronze(
        frame(spark, [make_quote(1, "a"), make_quote(2, "b"), make_quote(24, "c")])
    )
    lake.bronze.withdraw(
        frame(spark, [make_quote(2, "b"), make_quote(24, "c")]).select(SNAPSHOT_COL)
    )

    assert collect_rows(lake.bronze.read(), "id") == [("a",)]
    assert collect_rows(lake.read_latest_bronze(), "id") == [("a",)]


def test_overwrite_and_delete_require_the_owner_marker(spark, lake):
    foreign_file = Path(lake.bronze.path, "year=2025/month=10/day=06/coins.parquet")
    write_parquet(foreign_file, [make_quote(1, "a")])

    lake.write_bronze(frame(spark, [make_quote(2, "b")]))
    with pytest.raises(ForeignTableError, match=OWNER_MARKER):
        lake.write_bronze(frame(spark, [make_quote(1, "x")]))
    with pytest.raises(ForeignTableError):
        lake.bronze.withdraw(
            frame(spark, [make_quote(1, "a"), make_quote(2, "b")]).select(SNAPSHOT_COL)
        )
    assert foreign_file.exists()

    Path(lake.bronze.path, OWNER_MARKER).touch()
    lake.write_bronze(frame(spark, [make_quote(1, "x")]))
    assert_rows_equal(lake.bronze.read().select("id"), [("x",), ("b",)])


@pytest.mark.parametrize(("most_keys", "shuffled"), [(3, False), (2, True)])
def test_large_file_rewrite_skips_shuffle_within_broadcast_key_limit(
    spark, lake, most_keys, shuffled
):
    # Hashes compress poorly, so both daily partitions get a file of several megabytes.
    coins_df = spark.range(100_000).selectExpr(
        "string(id) AS id",
        "sha2(string(id), 256) AS name",
        f"if(id % 2 = 0, '{format_ingestion_timestamp(1)}', '{format_ingestion_timestamp(25)}') AS {SNAPSHOT_COL}",
    )
    lake.bronze.append(coins_df)
    updates_df = frame(spark, [make_quote(1, "0", 7.0), make_quote(1, "new", 8.0)])
    keys_df = frame(
        spark, [make_quote(1, "0"), make_quote(1, "new"), make_quote(25, "1")]
    ).select(SNAPSHOT_COL, "id")

    with (
        mock.patch("marketlayers.sources.table.MAX_BROADCAST_KEYS", most_keys),
        mock.patch.object(
            Table, "_write", autospec=True, side_effect=Table._write
        ) as write_spy,
    ):
        lake.bronze.replace(keys_df, updates_df)

    stored_df = lake.bronze.read()
    write_args = [call.args[2:] for call in write_spy.call_args_list]
    assert write_args == [("append", shuffled), ("overwrite", False)]
    assert stored_df.count() == stored_df.select("id").distinct().count() == 100_000
    affected_df = stored_df.filter("id IN ('0', '1', 'new')").select(
        "id", "current_price"
    )
    assert_rows_equal(affected_df, [("0", 7.0), ("new", 8.0)])


@pytest.mark.parametrize(("writes", "left"), [(1, "abc"), (2, "ax")])
def test_interrupted_bronze_rewrite_is_atomic(spark, lake, writes, left):
    lake.write_bronze(
        frame(spark, [make_quote(1, "a"), make_quote(2, "b"), make_quote(24, "c")])
    )
    keys_df = frame(spark, [make_quote(2, "b"), make_quote(24, "c")]).select(
        SNAPSHOT_COL
    )
    with stopping_after(writes, mid_swap=True), pytest.raises(Stopped):
        lake.bronze.replace(keys_df, frame(spark, [make_quote(2, "x")]))
    assert_rows_equal(lake.bronze.read().select("id"), list(zip(left)))

    lake.write_bronze(frame(spark, [make_quote(3, "z")]))
    assert_rows_equal(
        spark.read.parquet(lake.bronze.path).select("id"), list(zip(left + "z"))
    )


def test_completed_rewrite_cleans_up_staging_data(spark, lake):
    for name in "ab":
        lake.write_bronze(frame(spark, [make_quote(1, name)]))
    assert os.listdir(lake.root) == ["bronze"]


def test_uncommitted_files_from_a_killed_write_are_not_published(spark, lake):
    task_dir = Path(
        lake.bronze.path, "_temporary/0/task_1_m_0/year=2025/month=10/day=06"
    )
    write_parquet(task_dir / "part-0.parquet", [make_quote(1, "a")])
    lake.write_bronze(frame(spark, [make_quote(1, "a")]))
    assert lake.bronze.read().count() == 1


def test_latest_gold_is_empty_when_all_snapshot_rows_are_filtered_out(spark, lake):
    transform(frame(spark, [make_quote(1, "a"), make_quote(30, "a", price=0.0)]), lake)

    assert lake.read_latest_gold("top20").isEmpty()
    stats_df = lake.read_latest_gold("market_stats")
    assert collect_rows(stats_df, SNAPSHOT_COL, "total_coins") == [
        (format_ingestion_timestamp(30), 0)
    ]


def test_read_payloads_parses_json_and_skips_truncated_files(spark, tmp_path):
    # Synthetic payloads; the last one is truncated.
    (tmp_path / "1.json").write_text(
        '[\n {"id": "a", "total_volume": 12, "roi": {"x": 1}}\n]'
    )
    (tmp_path / "2.json").write_text('[{"id": "b", "total_volume": 12.7}, {"id": "c"}]')
    (tmp_path / "3.json").write_text('[{"id": "d"}, {"id"')

    coins_df = files.read_payloads(spark, str(tmp_path))
    assert_rows_equal(
        coins_df.select("id", "total_volume"), [("a", 12.0), ("b", 12.7), ("c", None)]
    )


def test_files_with_different_schemas_are_read_as_one_table(spark, tmp_path):
    narrow_schema = build_schema(id=STRING, total_volume=LONG, unwanted=LONG)
    string_schema = build_schema(id=STRING, total_volume=STRING, **{CHANGE_7D: STRING})
    write_parquet(
        tmp_path / "day=1/full.parquet", [make_quote(0, "a", **{CHANGE_7D: 2.0})]
    )
    write_parquet(
        tmp_path / "day=1/narrow [1].parquet",
        [{"id": "b", "total_volume": 3}],
        narrow_schema,
    )
    write_parquet(
        tmp_path / "day=2/text.parquet",
        [{"id": "c", "total_volume": " 1e1"}] * 2,
        string_schema,
    )
    (tmp_path / "day=2/interrupted.parquet").touch()

    result = files.read_with_schema_drift(spark, str(tmp_path))
    assert result.schema == BRONZE_SCHEMA
    assert_rows_equal(
        result.select("id", "total_volume", CHANGE_7D),
        [("a", 10.0, 2.0), ("b", 3.0, None), ("c", 10.0, None), ("c", 10.0, None)],
    )


def test_schema_drift_read_does_not_collect_a_row_per_file(spark, tmp_path):
    schema_variants = [
        (BRONZE_SCHEMA, 3.0),
        (build_schema(id=STRING, total_volume=LONG), 3),
        (build_schema(total_volume=STRING), "3"),
    ]
    contents = []
    for schema, volume in schema_variants:
        write_parquet(tmp_path / "form", [{"id": "a", "total_volume": volume}], schema)
        contents.append((tmp_path / "form").read_bytes())
    for day in range(5):
        (partition_dir := tmp_path / f"bronze/day={day}").mkdir(parents=True)
        for i in range(420):
            (partition_dir / f"{i}.parquet").write_bytes(
                contents[(day if day < 4 else i) % 3]
            )

    dataframe_cls = type(spark.range(0))
    collected_rows = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    with mock.patch.object(dataframe_cls, "collect", collect_spy):
        result = files.read_with_schema_drift(spark, str(tmp_path / "bronze"))
    assert len(collected_rows) == 7
    assert_rows_equal(result.groupBy("total_volume").count(), [(3.0, 2100)])


def test_incompatible_column_types_raise_an_error(spark, tmp_path):
    write_parquet(tmp_path / "1.parquet", [{"at": "soon"}], build_schema(at=STRING))
    write_parquet(tmp_path / "2.parquet", [{"at": None}], build_schema(at=TIMESTAMP))
    with pytest.raises(files.IncompatibleColumnsError, match="string and timestamp"):
        files.read_with_schema_drift(spark, str(tmp_path), schema=None)


def test_last_upload_is_read_without_opening_older_files(spark, tmp_path):
    # A deliberately corrupt file, which would fail the read if it were opened.
    (tmp_path / "old.parquet").write_text("not Parquet")
    os.utime(tmp_path / "old.parquet", (1_000, 1_000))
    for name in "ab":
        write_parquet(
            tmp_path / f"{name}.parquet",
            [make_quote(0, "earlier"), make_quote(1, name)],
        )
    assert_rows_equal(
        files.read_last_upload(spark, str(tmp_path)).select("id"), [("a",), ("b",)]
    )


def test_latest_file_is_selected_by_modification_time(spark, tmp_path):
    with pytest.raises(NoBronzeError):
        files.read_latest_file(spark, str(tmp_path))
    for name, mtime in (("a", 2_000), ("b", 3_000), ("c", 1_000)):
        write_parquet(tmp_path / f"{name}.parquet", [make_quote(0, name)])
        os.utime(tmp_path / f"{name}.parquet", (mtime, mtime))
    assert collect_rows(files.read_latest_file(spark, str(tmp_path)), "id") == [("b",)]


def test_checkpoint_dir_has_no_local_fallback_on_a_cluster():
    mock_spark = mock.Mock(conf={})
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_spark)

    mock_spark.conf[CHECKPOINT_SETTING] = "hdfs:///shared/"
    assert get_checkpoint_dir(mock_spark) == "hdfs:///shared"
