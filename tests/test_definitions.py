"""Test that every query with a SQL definition matches DuckDB's result for that SQL."""

from __future__ import annotations

import inspect
from datetime import datetime, timezone

import pytest

from marketlayers.catalog import QUERIES
from marketlayers.definitions import load_sql_definitions, build_standalone_sql
from marketlayers.runtime import settings
from tests.comparing import to_arrow_table, assert_tables_equal, run_sql

STATEMENTS = load_sql_definitions()

# These queries add a processing timestamp, so the SQL can only cover their other columns.
TIMESTAMPED_STATEMENTS = {
    "backfill_silver": build_standalone_sql(
        "SELECT * EXCLUDE (observed_at, day) FROM silver"
    ),
    "silver_from_text_quotes": build_standalone_sql("FROM text_silver"),
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    expected = run_sql(STATEMENTS[name], sample_dir)
    assert_tables_equal(QUERIES[name](spark, sample_dir), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_split_keys_in_non_utc_session(
    spark, odd_dir, lake, split_keys, name
):
    """Jobs and streams run twice against the same lake to verify idempotency."""
    query = QUERIES[name]
    expected = run_sql(STATEMENTS[name], odd_dir)
    runs = (
        [{"root": lake.root}] * 2
        if "root" in inspect.signature(query).parameters
        else [{}]
    )

    assert len(expected), "the odd market gives this query nothing to find"
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        for kwargs in runs:
            assert_tables_equal(query(spark, odd_dir, **kwargs), expected)


@pytest.mark.parametrize("name", TIMESTAMPED_STATEMENTS)
def test_silver_matches_sql_and_adds_processing_timestamp(spark, data_dir, name):
    started_at = datetime.now(timezone.utc)
    silver_table = to_arrow_table(QUERIES[name](spark, data_dir))

    (processed_at,) = silver_table["silver_processed_at"].unique().to_pylist()
    assert processed_at.endswith("+00:00")
    assert (
        started_at <= datetime.fromisoformat(processed_at) <= datetime.now(timezone.utc)
    )
    assert_tables_equal(
        silver_table.drop_columns("silver_processed_at"),
        run_sql(TIMESTAMPED_STATEMENTS[name], data_dir),
    )
