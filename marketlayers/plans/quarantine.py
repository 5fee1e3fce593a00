"""Quarantine rejected responses and quotes so they can be inspected or refetched."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlayers.operators.responses import validate_responses, failed_responses
from marketlayers.operators.silver import get_dropped_quotes
from marketlayers.schema import SNAPSHOT_KEY
from marketlayers.sources.lake import Lake
from marketlayers.sources.table import Table


def quarantine_responses(responses: DataFrame, lake: Lake) -> Table:
    """Store each failed response once, with body and reason, without shuffling valid responses."""
    failed = failed_responses(validate_responses(responses)).distinct()
    lake.failed_responses.insert_new(failed, ["response_id"])
    return lake.failed_responses


def quarantine_quotes(bronze: DataFrame, lake: Lake) -> Table:
    """Store the rows that fail cleaning, with columns unchanged. Expects complete snapshots."""
    dropped = get_dropped_quotes(bronze)
    table = lake.table("quarantine/quotes", dropped.schema)
    table.replace(
        bronze.select(*(c for c in SNAPSHOT_KEY if c in bronze.columns)), dropped
    )
    return table
