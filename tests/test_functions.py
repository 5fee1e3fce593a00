"""Test column expressions against plain Python. Malformed numbers and timestamps are synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from marketlayers.functions.formatting import format_percent, format_usd
from marketlayers.functions.numbers import (
    text_to_double,
    text_to_long,
    truncate_to_long,
)
from marketlayers.functions.times import (
    to_timestamp_column,
    iso_text,
    parse_iso,
    utc_date,
)
from marketlayers.runtime import settings
from marketlayers.schema import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tests.building import frame, format_ingestion_timestamp
from tests.comparing import collect_rows


@pytest.fixture(
    params=[("true", "UTC"), ("false", "Europe/Berlin")], ids=["ansi", "legacy"]
)
def apply(request, spark):
    """Yield a function that evaluates an expression on a list of values, in ANSI and legacy mode."""

    def evaluate(expression, values, data_type=STRING):
        df = frame(
            spark, ({"value": value} for value in values), build_schema(value=data_type)
        )
        return [
            row[0]
            for row in collect_rows(df.select(expression(col("value")).alias("result")))
        ]

    ansi_enabled, session_tz = request.param
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": ansi_enabled,
            "spark.sql.session.timeZone": session_tz,
        },
    ):
        yield evaluate


def test_numeric_text_matches_exact_decimal_arithmetic(apply):
    rng = Random(1)
    texts = [
        rng.choice(["", "-", "+", " "])
        + str(rng.randrange(10 ** rng.randrange(1, 22)))
        + rng.choice(["", ".", f".{rng.randrange(10**12)}"])
        + rng.choice(["", " ", f"e{rng.randrange(-20, 20)}", f"E+{rng.randrange(20)}"])
        for _ in range(500)
    ]
    texts += [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "9.223372036854775807e18",
        ".9",
        "0e99",
    ]
    truncated = [int(Decimal(text)) for text in texts]

    assert apply(text_to_double, texts) == [float(text) for text in texts]
    assert apply(text_to_long, texts) == [
        n if -(2**63) <= n < 2**63 else None for n in truncated
    ]


@pytest.mark.parametrize("convert", [text_to_double, text_to_long])
def test_invalid_numeric_text_returns_null(apply, convert):
    invalid_values = [
        None,
        "",
        ".",
        "-",
        "e5",
        "1e",
        "NaN",
        "Infinity",
        "1e999",
        "1,204",
        "7%",
        "1d",
        "1 2",
    ]
    assert apply(convert, invalid_values) == [None] * len(invalid_values)


def test_doubles_are_truncated_toward_zero(apply):
    values = [12.7, -12.7, -0.5, math.nan, 2.0**63, -(2.0**63), None]
    assert apply(truncate_to_long, values, DOUBLE) == [
        12,
        -12,
        0,
        None,
        None,
        -(2**63),
        None,
    ]


def test_equivalent_iso_strings_parse_to_same_timestamp(apply):
    iso_strings = [
        "2026-03-29T02:30:00Z",
        "2026-03-29T02:30:00.000Z",
        "2026-03-29T02:30:00",
        "2026-03-29T02:30",
        "2026-03-29T04:30:00+02:00",
        "2026-03-28T23:00:00-0330",
    ]
    assert set(apply(parse_iso, iso_strings)) == {datetime(2026, 3, 29, 2, 30)}


def test_invalid_timestamps_return_null(apply):
    invalid_values = [
        None,
        "",
        "now",
        "2026",
        "2026-02-30T00:00:00Z",
        "2026-01-01T25:00:00Z",
        "1767225600",
    ]
    assert apply(parse_iso, invalid_values) == [None] * len(invalid_values)


def test_timestamps_and_dates_use_utc_across_dst_transitions(apply):
    timestamps = [
        datetime(2026, 3, 29, 2, 30, tzinfo=timezone.utc),
        datetime(2025, 10, 26, 0, 30, 0, 120, tzinfo=timezone.utc),
        datetime(2025, 10, 26, 1, 30, 0, 120_000, tzinfo=timezone.utc),
        datetime(2025, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc),
    ]
    assert apply(iso_text, timestamps, TIMESTAMP) == [
        format_ingestion_timestamp(ts) for ts in timestamps
    ]
    assert apply(utc_date, timestamps, TIMESTAMP) == [ts.date() for ts in timestamps]


def test_naive_datetime_is_rejected(spark):
    with pytest.raises(ValueError, match="time zone"):
        to_timestamp_column(datetime(2026, 1, 1))


def test_formats_match_python(apply):
    amounts = [0.0, 0.125, 0.999179, 1234.5, 67096.0, -1234.567, 1e12]
    caps = [0, -1234, 2**63 - 1]

    assert apply(lambda c: format_usd(c, 4), amounts, DOUBLE) == [
        f"${a:,.4f}" for a in amounts
    ]
    assert apply(lambda c: format_usd(c, 0), caps, LONG) == [
        f"${cap:,}" for cap in caps
    ]
    assert apply(format_percent, amounts, DOUBLE) == [f"{a:.2f}%" for a in amounts]
    assert apply(format_percent, [None], DOUBLE) == [None]
