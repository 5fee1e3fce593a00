"""Ingest saved API responses into bronze."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, when

from marketlayers.operators.responses import (
    validate_responses,
    deduplicate_responses,
    failed_responses,
    extract_quotes,
)
from marketlayers.runtime import staged
from marketlayers.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Input counts for a run: valid responses, their quotes, and failed responses by reason."""

    location: str
    responses: int
    quotes: int
    failures: dict[str, int]


def ingest(responses: DataFrame, lake: Lake) -> IngestReport:
    """Idempotently write each valid response as a bronze snapshot and quarantine failed ones."""
    return store_validated_responses(
        staged(deduplicate_responses(responses, decoded), "responses"), lake
    )


def decoded(responses: DataFrame) -> DataFrame:
    """Validate responses and count their quotes, keeping the raw body only for failures."""
    validated = validate_responses(responses)
    body = when(col("reason").isNotNull(), col("body"))
    return validated.withColumns({"body": body, "quotes": array_size("coins")})


def store_validated_responses(validated: DataFrame, lake: Lake) -> IngestReport:
    """Run the write step of `ingest` on deduplicated `decoded` output that the caller can reuse."""
    counts = validated.groupBy("reason").agg(
        count("*").alias("responses"), F.sum("quotes").alias("quotes")
    )
    counts_by_reason = {row.reason: row for row in counts.collect()}
    valid_counts = counts_by_reason.pop(None, None)
    report = IngestReport(
        location=lake.bronze.path,
        responses=valid_counts.responses if valid_counts else 0,
        quotes=valid_counts.quotes if valid_counts else 0,
        failures={
            reason: counts_by_reason[reason].responses
            for reason in sorted(counts_by_reason)
        },
    )
    if report.failures:
        lake.failed_responses.insert_new(failed_responses(validated), ["response_id"])
        log.warning(
            "failed responses are in %s: %s",
            lake.failed_responses.path,
            report.failures,
        )
    if report.responses:
        lake.bronze.insert_new(extract_quotes(validated), ["response_id"])
    log.info(
        "%s has %d quotes of %d responses",
        report.location,
        report.quotes,
        report.responses,
    )
    return report
