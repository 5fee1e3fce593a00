"""Skew-aware window computations over each key's full history.

The leading coin appears in every fetch, so a window partitioned by coin would sort a large share
of the data in a single task. A `Timeline` therefore counts rows per key and handles two cases:

- A regular key (`quiet`) fits in one task. It is shuffled once, and later steps need no shuffle.
- A hot key (`busy`) is pre-aggregated before its shuffle and split into blocks at time quantiles,
  which also spreads out bursts of polls. Each block is aggregated to one summary row, the summaries
  are combined in order, and each block is then processed independently with the carried-in values.

The counts also size the shuffles, since a task buffers its rows once per downstream sort.
Hot key selection and block boundaries affect only the distribution of work, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    unix_micros,
    when,
)

from marketlayers.functions.frames import preceding_frame
from marketlayers.functions.times import add_micros
from marketlayers.operators.skew import (
    compute_block_count,
    busy_keys,
    repartition_for_row_count,
    stage_with_sized_shuffles,
)

BLOCK_COL = "_block"
_BOUNDARY_COL = "_edge"

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class Scan:
    """A window computation over `value` in the other rows with the same key.

    `summarise` aggregates a block, given the value and the timestamp of its non-null rows. `look`
    builds the window expression for a named column and applies to both rows and block summaries.
    The window is in descending order if `backwards` is set.
    """

    value: Column
    summarise: Callable[[Column, Column], Column]
    look: Callable[[str, WindowSpec], Column]
    backwards: bool = False


def previous_value(value: Column) -> Scan:
    """Build a scan for the previous non-null value. Requires at most one value per key and time."""
    return Scan(
        value, max_by, lambda name, w: F.expr(f"lag(`{name}`) IGNORE NULLS").over(w)
    )


def next_value(value: Column) -> Scan:
    """Build a scan for the next non-null value. Requires at most one value per key and time."""
    return Scan(
        value, min_by, lambda name, w: F.expr(f"lead(`{name}`) IGNORE NULLS").over(w)
    )


def aggregate_preceding(aggregate: Aggregate, value: Column) -> Scan:
    """Build a scan for the minimum, maximum or sum of `value` over the preceding rows."""
    return Scan(
        value,
        lambda v, _: aggregate(v),
        lambda name, w: aggregate(name).over(preceding_frame(w)),
    )


def aggregate_following(aggregate: Aggregate, value: Column) -> Scan:
    """Build a scan for the minimum, maximum or sum of `value` over the following rows."""
    return replace(aggregate_preceding(aggregate, value), backwards=True)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `key` and ordered by `time`, then `ties`. These columns are never null.

    `quiet` holds the rows of keys that fit in one task. `busy` holds the hot key rows, if any:
    at most `busy_rows` rows, split into blocks at `cuts` (microseconds since the epoch).
    """

    key: str
    time: str
    quiet: DataFrame
    busy: DataFrame | None = None
    cuts: Sequence[int] = ()
    ties: Sequence[str] = ()
    busy_rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, key: str, time: str, **aggs: Column) -> Timeline:
        """Build a timeline by aggregating `df` to one row per key and time using `aggs`."""

        def aggregate_rows(subset: DataFrame) -> DataFrame:
            return subset.groupBy(key, time).agg(
                *(expr.alias(name) for name, expr in aggs.items())
            )

        hot_counts, regular_row_count = busy_keys(df, key)
        if not hot_counts:
            return cls(
                key,
                time,
                aggregate_rows(repartition_for_row_count(df, regular_row_count, key)),
            )

        is_hot = col(key).isin(sorted(hot_counts))
        hot_row_count = sum(hot_counts.values())
        # Materialise these rows because the quantiles, block summaries and blocks all read them.
        hot_df = stage_with_sized_shuffles(
            aggregate_rows(df.filter(is_hot)), hot_row_count, "busy-keys"
        )
        num_blocks = compute_block_count(df.sparkSession, hot_row_count)
        splits = hot_df.select(unix_micros(time).alias("micros")).approxQuantile(
            "micros",
            [n / num_blocks for n in range(1, num_blocks)],
            relativeError=0.1 / num_blocks,
        )
        regular_df = aggregate_rows(
            repartition_for_row_count(df.filter(~is_hot), regular_row_count, key)
        )
        return cls(
            key,
            time,
            regular_df,
            hot_df,
            sorted(set(map(int, splits))),
            busy_rows=hot_row_count,
        )

    def rows(self) -> DataFrame:
        return self.quiet if self.busy is None else self.quiet.unionByName(self.busy)

    def per_key(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply `aggregate`, which must aggregate each key independently of the others.

        Unlike aggregating `rows()`, this avoids reshuffling regular keys and sizes hot key shuffles.
        """
        regular_df = aggregate(self.quiet)
        if self.busy is None:
            return regular_df
        return regular_df.unionByName(
            stage_with_sized_shuffles(aggregate(self.busy), self.busy_rows, "per-key")
        )

    def with_columns(self, **columns: Column) -> Timeline:
        """Add or replace columns using row-level expressions."""
        hot_df = None if self.busy is None else self.busy.withColumns(columns)
        return replace(self, quiet=self.quiet.withColumns(columns), busy=hot_df)

    def with_copies(self, offset_micros: int) -> Timeline:
        """Add a copy of every row shifted by `offset_micros`, so scans also run as of that time.

        Copies have `is_original` set to false and sort before originals with the same timestamp.
        """
        time = when(col("is_original"), col(self.time)).otherwise(
            add_micros(self.time, offset_micros)
        )
        duplicated = self.with_columns(is_original=explode(lit([False, True])))
        splits = sorted({*self.cuts, *(split + offset_micros for split in self.cuts)})
        shifted = duplicated.with_columns(**{self.time: time})
        return replace(
            shifted, cuts=splits, ties=["is_original"], busy_rows=2 * self.busy_rows
        )

    def scan(self, within: Sequence[str] = (), **scans: Scan) -> Timeline:
        """Add a column for each of `scans`, with windows partitioned by the key and `within`."""
        partition_cols = [self.key, *within]
        order_cols = [self.time, *self.ties]

        def build_window_exprs(
            partition_by: Sequence[str], order_by: Sequence[str]
        ) -> dict[str, Column]:
            asc_window = Window.partitionBy(*partition_by).orderBy(*order_by)
            desc_window = Window.partitionBy(*partition_by).orderBy(
                *map(desc, order_by)
            )
            return {
                name: scan.look(name, desc_window if scan.backwards else asc_window)
                for name, scan in scans.items()
            }

        def summarise_block(name: str) -> Column:
            value_time = when(col(name).isNotNull(), col(self.time))
            return scans[name].summarise(col(name), value_time).alias(name)

        scan_inputs = self.with_columns(
            **{name: scan.value for name, scan in scans.items()}
        )
        regular_df = scan_inputs.quiet.withColumns(
            build_window_exprs(partition_cols, order_cols)
        )
        if self.busy is None:
            return replace(self, quiet=regular_df)

        # Carry in values from the other blocks through a boundary row at each end of a block.
        blocks = scan_inputs.busy_in_blocks()
        boundary_rows = (
            blocks.groupBy(*partition_cols, BLOCK_COL)
            .agg(*map(summarise_block, scans))
            .withColumns(build_window_exprs(partition_cols, [BLOCK_COL]))
            .withColumn(_BOUNDARY_COL, explode(lit([-1, 1])))
        )
        padded = blocks.withColumn(_BOUNDARY_COL, lit(0)).unionByName(
            boundary_rows, allowMissingColumns=True
        )
        hot_df = (
            repartition_for_row_count(
                padded, self.busy_rows, *partition_cols, BLOCK_COL
            )
            .withColumns(
                build_window_exprs(
                    [*partition_cols, BLOCK_COL], [_BOUNDARY_COL, *order_cols]
                )
            )
            .filter(col(_BOUNDARY_COL) == 0)
            .drop(BLOCK_COL, _BOUNDARY_COL)
        )
        return replace(self, quiet=regular_df, busy=hot_df)

    def busy_in_blocks(self) -> DataFrame:
        """Return the hot key rows with their block index in `BLOCK_COL`, found by binary search."""
        splits = [-math.inf, *self.cuts, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_micros", outputCol=BLOCK_COL)
        with_micros = self.busy.withColumn("_micros", unix_micros(self.time))
        return (
            bucketizer.transform(with_micros)
            .withColumn(BLOCK_COL, col(BLOCK_COL).cast("int"))
            .drop("_micros")
        )
