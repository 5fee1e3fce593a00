"""Number formatting for the dashboard. Nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit, replace


def to_billions(amount: Column) -> Column:
    return amount / 1e9


def format_usd(amount: Column, decimals: int) -> Column:
    """Format a dollar amount with thousands separators, e.g. $1,234.50 or $-1,234."""
    return concat(lit("$"), format_number(amount, decimals))


def format_percent(percent: Column) -> Column:
    """Format a percentage with two decimals and no separators or plus sign, e.g. -0.13%."""
    return concat(replace(format_number(percent, 2), lit(",")), lit("%"))
