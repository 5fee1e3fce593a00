"""Dry-run the merge of late quotes into silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from marketlayers.functions.times import ingested_at, ingestion_day, seconds_between
from marketlayers.operators.keys import semi_join
from marketlayers.operators.revisions import QUOTE_KEY, get_latest_revisions
from marketlayers.operators.silver import build_silver, passes_cleaning


def late_quote_effects(deliveries: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count the quotes a merge would insert, update, delete or skip for each snapshot day.

    A merge rewrites the days listed here. `longest_delay_seconds` is the maximum delay between a
    fetch and a quote's latest revision, which shows how long to wait before treating a day as final.
    """
    latest_revisions = get_latest_revisions(deliveries)
    matched_keys = semi_join(
        build_silver(bronze).select(*QUOTE_KEY), latest_revisions.select(*QUOTE_KEY)
    )
    is_matched = col("was_kept").isNotNull()
    is_valid = passes_cleaning(latest_revisions)
    return (
        latest_revisions.join(
            matched_keys.distinct().withColumn("was_kept", lit(True)),
            [*QUOTE_KEY],
            "left",
        )
        .groupBy(ingestion_day().alias("day"))
        .agg(
            count_if(~is_matched & is_valid).alias("inserted"),
            count_if(is_matched & is_valid).alias("updated"),
            count_if(is_matched & ~is_valid).alias("deleted"),
            count_if(~is_matched & ~is_valid).alias("left_out"),
            F.max(seconds_between(ingested_at(), "delivered_at")).alias(
                "longest_delay_seconds"
            ),
        )
    )
