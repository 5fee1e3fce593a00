"""UTC timestamp and date helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    current_timezone,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_extract,
    replace,
    sequence,
    substring,
    timestamp_add,
    timestamp_micros,
    transform,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from marketlayers.schema import SNAPSHOT_COL

# Durations in microseconds. Spark's built-in day intervals follow local time across DST changes.
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_ISO_MINUTE_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"
_SECONDS_PATTERN = r":\d{2}(?:\.\d+)?"
_ZONE_PATTERN = r"Z|[+-]\d{2}(?::?\d{2})?"
_ISO_COMPLETE_PATTERN = (
    rf"^{_ISO_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:{_ZONE_PATTERN})\z"
)
_ISO_PATTERN = rf"^({_ISO_MINUTE_PATTERN})({_SECONDS_PATTERN})?({_ZONE_PATTERN})?\z"

TimestampLike = datetime | Column | None


def to_timestamp_column(time: TimestampLike) -> Column:
    """Return a timestamp column from a timezone-aware datetime or a column; None means now."""
    if isinstance(time, Column):
        return time
    if time is not None and time.utcoffset() is None:
        raise ValueError("the time must carry a time zone")
    return lit(time or datetime.now(timezone.utc))


def ingested_at() -> Column:
    """Return the fetch time of a row's snapshot. UTC sessions skip the per-row time zone lookup."""
    is_utc = current_timezone().isin("UTC", "Etc/UTC")
    text = when(is_utc, col(SNAPSHOT_COL)).otherwise(concat(SNAPSHOT_COL, lit("Z")))
    return text.cast("timestamp")


def ingestion_day() -> Column:
    """Return the UTC date of a row's snapshot."""
    return col(SNAPSHOT_COL).cast("date")


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; return null if invalid."""

    def extract_group(group: int, default: str) -> Column:
        extracted = regexp_extract(text, _ISO_PATTERN, group)
        return when(extracted == "", default).otherwise(extracted)

    with_defaults = concat(
        regexp_extract(text, _ISO_PATTERN, 1),
        extract_group(2, ":00"),
        extract_group(3, "Z"),
    )
    normalized = when(text.rlike(_ISO_COMPLETE_PATTERN), text).when(
        text.rlike(_ISO_PATTERN), with_defaults
    )
    return normalized.try_cast("timestamp")


def _micros_to_utc_ntz(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz"))


def utc_date(time: Column | str) -> Column:
    return _micros_to_utc_ntz(unix_micros(time)).cast("date")


def iso_text(time: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. 2026-01-20T08:05:09.120000, omitting a zero fraction."""
    fraction = pmod(unix_micros(time), lit(SECOND))
    seconds = _micros_to_utc_ntz(floor_micros(time, SECOND)).cast("string")
    return when(
        fraction.isNotNull(),
        concat_ws(
            ".",
            replace(seconds, lit(" "), lit("T")),
            when(fraction > 0, lpad(fraction.cast("string"), 6, "0")),
        ),
    )


def floor_micros(time: Column | str, interval: int) -> Column:
    """Round `time` down to a multiple of `interval`, in microseconds since the epoch."""
    micros = unix_micros(time)
    return micros - pmod(micros, lit(interval))


def add_micros(time: Column | str, micros: int) -> Column:
    return timestamp_micros(unix_micros(time) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / SECOND


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def dates_between(start: Column | str, end: Column | str) -> Column:
    """Return an array of all dates from `start` to `end`, inclusive."""
    return transform(
        sequence(unix_date(start), unix_date(end)), lambda n: date_from_unix_date(n)
    )


def date_parts(iso: Column | str) -> dict[str, Column]:
    """Extract zero-padded year, month and day partition values from an ISO 8601 string."""
    return {
        "year": substring(iso, 1, 4),
        "month": substring(iso, 6, 2),
        "day": substring(iso, 9, 2),
    }
