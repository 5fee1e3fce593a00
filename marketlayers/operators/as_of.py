"""As-of (point-in-time) joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit

from marketlayers.operators.timeline import Timeline, next_value, previous_value


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key_col: str,
    time_col: str,
    forwards: bool = False,
) -> DataFrame:
    """Join each left row to its key's latest `fact` at or before its time; null if there is none.

    With `forwards`, use the first fact strictly after its time instead. Ties on key and time
    resolve to the minimum fact. The inputs are unioned and scanned in time order to avoid a range
    join, and each distinct key and time is looked up once.
    """
    fact = col("fact")
    combined_df = (
        left_df.select(key_col, time_col, lit(True).alias("_probed"))
        .unionByName(right_df.select(key_col, time_col, fact), allowMissingColumns=True)
        .filter(col(key_col).isNotNull())
    )
    matched_fact = col("_next") if forwards else coalesce(fact, "_previous")
    lookup_df = (
        Timeline.of(
            combined_df, key_col, time_col, fact=F.min(fact), _probed=bool_or("_probed")
        )
        .scan(_previous=previous_value(fact), _next=next_value(fact))
        .rows()
        .filter("_probed")
        .select(key_col, time_col, matched_fact.alias("fact"))
    )
    return left_df.join(lookup_df, [key_col, time_col], "left")
