"""Null-safe semi and anti joins for filtering rows by a table of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from marketlayers.runtime import staged

# With short keys, this limits the broadcast hash table to a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def _filtering_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    renamed_keys = keys.toDF(*(f"_key_{name}" for name in keys.columns))
    join_conditions = [
        col(name).eqNullSafe(col(f"_key_{name}")) for name in keys.columns
    ]
    return df.join(renamed_keys, join_conditions, how)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` with a null-safe match on all columns of `keys`."""
    return _filtering_join(df, keys, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` with no null-safe match in `keys`; the complement of `semi_join`."""
    return _filtering_join(df, keys, "left_anti")


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, most: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Keep rows matching the non-null `keys`, or all rows if there are more than `most` keys.

    Use this only as an optimisation. The keys are counted before they are broadcast, and above
    the limit the filter is skipped because it would require a shuffle of its own.
    """
    keys = staged(keys, "keys")
    if keys.count() > most:
        return df
    return df.join(broadcast(keys), keys.columns, "left_semi")
