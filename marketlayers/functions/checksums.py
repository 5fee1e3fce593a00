"""Checksums for comparing the contents of large tables without a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, xxhash64


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash. Its exact sum is an order-independent checksum."""
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    return xxhash64(*columns, *map(isnull, columns))
