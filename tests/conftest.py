"""Shared fixtures for the Spark session, sample tables and a per-test lake."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from marketlayers.operators.skew import HOT_KEY_ROWS_SETTING
from marketlayers.runtime import settings
from marketlayers.session import build_session
from marketlayers.sources.inputs import BRONZE_QUOTES
from marketlayers.sources.lake import Lake
from tests.odd_market import write_edge_case_market


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    directory = tmp_path_factory.mktemp("odd-market")
    write_edge_case_market(directory)
    return str(directory)


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def sample_bronze(spark: SparkSession, sample_dir: str) -> DataFrame:
    return BRONZE_QUOTES.read(spark, sample_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "a lake"))


@pytest.fixture
def split_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold to exercise the skew handling used for large tables."""
    with settings(spark, {HOT_KEY_ROWS_SETTING: "5"}):
        yield
