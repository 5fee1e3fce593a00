"""Late-arriving quotes that add a coin to an existing snapshot or correct one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from marketlayers.operators.keys import anti_join
from marketlayers.operators.ranking import top_n
from marketlayers.schema import SNAPSHOT_COL

QUOTE_KEY = (SNAPSHOT_COL, "id")


def get_latest_revisions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each snapshot and coin, ignoring null coin ids."""
    latest_first = [desc("delivered_at"), desc("delivery_id")]
    valid_df = deliveries.filter(col("id").isNotNull())
    return top_n(valid_df, 1, latest_first, QUOTE_KEY).drop("position")


def apply_revisions(bronze_df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revisions into bronze by snapshot and coin.

    A revision replaces all matching rows in full, so its nulls overwrite existing values.
    """
    unchanged_df = anti_join(bronze_df, revisions.select(*QUOTE_KEY))
    return unchanged_df.unionByName(revisions, allowMissingColumns=True)
