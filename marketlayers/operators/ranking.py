"""Rankings within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from marketlayers.functions.frames import (
    preceding_frame,
    cumulative_frame,
    unbounded_frame,
)
from marketlayers.runtime import checkpoint_dataframe

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SLICE_COL = "_slice"


def market_cap_order(*tie_breakers: str) -> list[Column]:
    """Return sort expressions: market cap descending, then `tie_breakers` ascending, nulls last."""
    return [desc_nulls_last("market_cap"), *map(asc_nulls_last, tie_breakers)]


def top_n(
    df: DataFrame, n: int, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position`.

    Spark's window group limit keeps `n` rows per group and task before the shuffle, avoiding skew
    from large groups. It only applies to small `n`, so larger values use `rank_within_groups`.
    """
    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        top_df = rank_within_groups(df, order_by, by).filter(col("rank") <= n)
        return top_df.select(*df.columns, col("rank").cast("int").alias("position"))
    candidates = df if by else df.orderBy(*order_by).limit(n)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn("position", position).filter(col("position") <= n)


def rank_within_groups(
    df: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
    running_sums: Mapping[str, Column] | None = None,
    split: bool = True,
) -> DataFrame:
    """Add a 1-based row number per group as `rank` and the group size as `rank_total`.

    Each entry in `running_sums` adds a running sum as `<name>` and the group total as
    `<name>_total`. Neither these values nor the `by` columns may be null. Disable `split` only
    if every group is known to fit in one task.
    """
    sum_exprs = {"rank": lit(1), **(running_sums or {})}
    if split:
        return _add_running_sums_by_slice(df, order_by, by, sum_exprs)
    window = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumns(
        {
            f"{name}_total": F.sum(expr).over(unbounded_frame(window))
            for name, expr in sum_exprs.items()
        }
        | {
            name: F.sum(expr).over(cumulative_frame(window))
            for name, expr in sum_exprs.items()
        }
    )


def _add_running_sums_by_slice(
    df: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Compute running sums over range partitions (slices), so a large group spans many tasks.

    Each slice's local sums are offset by the totals of the preceding slices. Range boundaries are
    sampled, so the slices are checkpointed to stay consistent across both join sides and retries.
    """
    # Using the source partition id as the last range key lets boundaries split identical rows.
    partitioned_df = checkpoint_dataframe(
        df.withColumn(_SLICE_COL, spark_partition_id())
        .repartitionByRange(*by, *order_by, _SLICE_COL)
        .withColumn(_SLICE_COL, spark_partition_id())
    )
    offset_window = Window.partitionBy(*by).orderBy(_SLICE_COL)
    offsets = (
        partitioned_df.groupBy(*by, _SLICE_COL)
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
        .select(
            *by,
            _SLICE_COL,
            *(
                F.sum(name).over(unbounded_frame(offset_window)).alias(f"{name}_total")
                for name in sum_exprs
            ),
            *(
                zeroifnull(F.sum(name).over(preceding_frame(offset_window))).alias(name)
                for name in sum_exprs
            ),
        )
    )
    local_window = cumulative_frame(
        Window.partitionBy(*by, _SLICE_COL).orderBy(*order_by)
    )
    return (
        partitioned_df.join(offsets, [*by, _SLICE_COL])
        .withColumns(
            {
                name: col(name) + F.sum(sum_exprs[name]).over(local_window)
                for name in sum_exprs
            }
        )
        .drop(_SLICE_COL)
    )


def max_per_group(
    df: DataFrame, by: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of the `order_by` columns per group. Nulls sort lowest.

    Partial aggregation means each task shuffles one row per group, regardless of group size.
    """
    max_df = df.groupBy(*by).agg(F.max(struct(*order_by)).alias("_best"))
    return max_df.select("*", "_best.*").drop("_best")
