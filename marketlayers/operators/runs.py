"""Detection of runs of consecutive rows with the same state per key (gaps and islands)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
)

from marketlayers.functions.frames import cumulative_frame
from marketlayers.operators.skew import repartition_for_row_count
from marketlayers.operators.timeline import BLOCK_COL, Aggregate, Timeline

Measure = tuple[Aggregate, Column]


def find_runs(timeline: Timeline, state: str, **measures: Measure) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same non-null `state`.

    `run` is numbered from 1 per key. `started_at`, `ended_at` and `observations` describe the run,
    and `next_at` is the start of the next one. `measures` adds min, max or sum aggregations.
    """
    key_col, time_col = timeline.key, timeline.time
    measures = {
        "started_at": (F.min, col(time_col)),
        "ended_at": (F.max, col(time_col)),
        "observations": (F.sum, lit(1)),
        **measures,
    }
    non_skewed_runs = _find_runs_within_groups(
        timeline.quiet, [key_col], time_col, state, measures
    )
    if timeline.busy is None:
        return non_skewed_runs

    blocks = repartition_for_row_count(
        timeline.busy_in_blocks(), timeline.busy_rows, key_col, BLOCK_COL
    )
    partial_runs = _find_runs_within_groups(
        blocks, [key_col, BLOCK_COL], time_col, state, measures
    )
    merged_runs = (
        _renumber_runs_across_blocks(partial_runs, key_col, state)
        .groupBy(key_col, "run", state)
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()),
            max_by("next_at", "started_at").alias("next_at"),
        )
    )
    return non_skewed_runs.unionByName(merged_runs)


def _find_runs_within_groups(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    state: str,
    measures: Mapping[str, Measure],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(time_col)
    is_run_start = ~col(state).eqNullSafe(lag(state).over(window))
    return (
        df.withColumns(
            {"_starts": is_run_start, "next_at": lead(time_col).over(window)}
        )
        .withColumn("run", count_if("_starts").over(cumulative_frame(window)))
        .groupBy(*by, "run", state)
        .agg(
            *(
                agg_func(expr).alias(name)
                for name, (agg_func, expr) in measures.items()
            ),
            max_by("next_at", time_col).alias("next_at"),
        )
    )


def _renumber_runs_across_blocks(
    partial_runs: DataFrame, key_col: str, state: str
) -> DataFrame:
    """Renumber per-block runs so that a run spanning several blocks has a single run number."""
    block_stats = partial_runs.groupBy(key_col, BLOCK_COL).agg(
        min_by(state, "run").alias("first_state"),
        max_by(state, "run").alias("last_state"),
        F.max("run").alias("pieces"),
        F.min("started_at").alias("started_at"),
    )
    window = Window.partitionBy(key_col).orderBy(BLOCK_COL)
    is_continuation = col("first_state").eqNullSafe(lag("last_state").over(window))
    prior_partial_count = F.sum("pieces").over(cumulative_frame(window)) - col("pieces")
    block_offsets = block_stats.withColumn("continues", is_continuation).select(
        key_col,
        BLOCK_COL,
        (
            prior_partial_count - count_if("continues").over(cumulative_frame(window))
        ).alias("_offset"),
        lead("started_at").over(window).alias("_next_block_at"),
    )
    return partial_runs.join(block_offsets, [key_col, BLOCK_COL]).withColumns(
        {
            "run": col("run") + col("_offset"),
            "next_at": coalesce("next_at", "_next_block_at"),
        }
    )
