"""Numeric conversions that return null for invalid values instead of failing the job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    nanvl,
    regexp_extract,
    rpad,
    shiftright,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
)

# Capture groups: sign, integer digits, fractional digits, exponent.
_NUMBER_PATTERN = r"^\s*([+-]?)(?=\.?\d)(\d*+)(?:\.(\d*+))?(?:[eE]([+-]?\d++))?\s*\z"
_PLAIN_DECIMAL_PATTERN = r"^[+-]?\d++(?:\.\d*+)?\z"

_LONG_LIMIT = 2.0**63


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null. NaN marks a missing value, but Spark sorts it above every number."""
    return nanvl(number, lit(None))


def text_to_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double; return null otherwise."""
    number = when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return nan_to_null(number % math.inf)


def text_to_long(text: Column) -> Column:
    """Parse decimal or scientific notation as a long, truncating toward zero.

    Invalid input and 64-bit overflow return null. The decimal point is shifted in the string
    because a double preserves only 15 of a long's 19 digits.
    """
    sign, integer, fraction, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, i) for i in (1, 2, 3, 4)
    )
    point_position = length(integer) + when(exponent == "", 0).otherwise(
        exponent.try_cast("int")
    )
    truncated = concat(
        sign, lit("0"), rpad(concat(integer, fraction), point_position, "0")
    )
    magnitude = F.abs(text_to_double(text))
    return (
        when(
            text.rlike(_PLAIN_DECIMAL_PATTERN),
            substring_index(text, ".", 1).try_cast("long"),
        )
        .when(magnitude < 0.5, 0)
        .when(magnitude <= _LONG_LIMIT, truncated.try_cast("long"))
    )


def truncate_to_long(number: Column) -> Column:
    """Truncate a double toward zero; return null for NaN or 64-bit overflow."""
    return when(
        (number >= -_LONG_LIMIT) & (number < _LONG_LIMIT), number.try_cast("long")
    )


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert `value` from `source_type` to `target_type` (string, double or long)."""
    if source_type == target_type:
        return value
    if isinstance(target_type, StringType):
        return value.cast(target_type)
    target_is_long = isinstance(target_type, LongType)
    if isinstance(source_type, StringType):
        return text_to_long(value) if target_is_long else text_to_double(value)
    if target_is_long and isinstance(source_type, (FloatType, DoubleType)):
        return truncate_to_long(value)
    return (value if isinstance(source_type, NumericType) else lit(None)).try_cast(
        target_type
    )


def exact_sum(column: str) -> Column:
    """Sum a long column as decimal(38,0) to avoid overflow."""
    return F.sum(col(column).cast("decimal(28,0)"))


def percent_change(value: Column, base: Column) -> Column:
    return 100 * (value / base - 1)


def sorted_array_median(values: Column) -> Column:
    """Return the median of a short, sorted array, or null if it is empty."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
