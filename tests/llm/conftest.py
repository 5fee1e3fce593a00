"""Fixture that runs a test against the operators' small-input and large-input code paths."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from marketlayers.runtime import settings
from tests.llm.corpus import LARGE_INPUT_CONF


@pytest.fixture(params=[{}, LARGE_INPUT_CONF], ids=["small", "as if large"])
def any_size(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    with settings(spark, request.param):
        yield
