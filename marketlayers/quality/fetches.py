"""Quality checks for feed availability and response completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    split,
    try_parse_url,
    try_url_decode,
    when,
)

from marketlayers.operators.responses import validate_responses, deduplicate_responses
from marketlayers.operators.runs import find_runs
from marketlayers.operators.timeline import Timeline
from marketlayers.runtime import staged


def find_feed_outages(responses: DataFrame) -> DataFrame:
    """Find each host's runs of consecutive fetches with no snapshot, and their recovery times.

    Responses with the same timestamp count as one fetch, which fails only if all of them fail.
    """
    host = coalesce(try_parse_url("request_url", lit("HOST")), lit(""))
    is_failed = col("reason").isNotNull().alias("failed")
    # Stage the outcomes so that the response bodies are parsed only once.
    outcomes = validate_responses(responses).select(
        host.alias("host"), "fetched_at", is_failed
    )
    fetches = Timeline.of(
        staged(outcomes, "outcomes"), "host", "fetched_at", failed=bool_and("failed")
    )
    return (
        find_runs(fetches, "failed")
        .filter("failed")
        .select(
            "host",
            "started_at",
            col("ended_at").alias("last_failed_at"),
            col("next_at").alias("recovered_at"),
            col("observations").alias("failed_fetches"),
        )
    )


def find_missing_coins(responses: DataFrame) -> DataFrame:
    """Find coins requested by id but missing from a valid response, which ingest cannot detect.

    `still_unanswered` flags coins not returned since: candidates for removal from the polling list.
    """
    ids_param = try_url_decode(try_parse_url("request_url", lit("QUERY"), lit("ids")))
    requested_ids = array_distinct(array_remove(split(ids_param, ","), ""))
    is_answered = array_contains("sent", col("id"))
    fetched_at = col("fetched_at")
    return (
        validate_responses(
            deduplicate_responses(responses.filter(ids_param.isNotNull()))
        )
        .filter(col("reason").isNull())
        .select(
            fetched_at,
            array_compact("coins.id").alias("sent"),
            explode(requested_ids).alias("id"),
        )
        .groupBy("id")
        .agg(
            count("*").alias("requests"),
            count_if(~is_answered).alias("unanswered"),
            F.max(when(is_answered, fetched_at)).alias("last_answered_at"),
            F.max(when(~is_answered, fetched_at)).alias("last_unanswered_at"),
        )
        .filter(col("unanswered") > 0)
        .withColumn(
            "still_unanswered",
            coalesce(col("last_unanswered_at") > col("last_answered_at"), lit(True)),
        )
    )
