"""Validation and parsing of saved price feed responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from marketlayers.operators.bronze import conform_to_schema, add_ingestion_timestamp
from marketlayers.operators.keys import MAX_BROADCAST_KEYS, semi_join, anti_join
from marketlayers.schema import (
    BRONZE_SCHEMA,
    PAYLOAD_STRING_SCHEMA,
    RESPONSE_SCHEMA,
    SNAPSHOT_COL,
    STRING,
    require_columns,
)

HTTP_OK = 200

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a market cap written as a JSON number with a fraction or an exponent.
_FLOAT_MARKET_CAP_PATTERN = r'("market_cap"\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=[\s,}])'


def _sentinel_id() -> Column:
    return xxhash64("body").cast("string")


def _sentinel_json() -> Column:
    return concat(lit('[{"id":"'), _sentinel_id(), lit('"}]'))


def _parse_with_sentinel(element_type: DataType) -> Column:
    """Parse the response body wrapped in the JSON array `[body, sentinel]`.

    Spark ignores content after the first JSON value and accepts a single object as an array.
    Wrapping prevents both: the sentinel, which contains the body's hash, is parsed as the second
    element only if the body is exactly one value of `element_type`.

    Fractional market caps are quoted to preserve precision, as Spark would parse them as doubles.
    """
    body = regexp_replace("body", _FLOAT_MARKET_CAP_PATTERN, '$1"$2"')
    wrapped_json = concat(lit("["), body, lit(","), _sentinel_json(), lit("]"))
    return from_json(wrapped_json, ArrayType(element_type), _STRICT_JSON_OPTIONS)


def deduplicate_responses(
    responses: DataFrame,
    decode: Callable[[DataFrame], DataFrame] = lambda df: df,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Deduplicate responses and apply `decode`. Duplicates are identical in all columns.

    Only ids are shuffled to find duplicates, followed by just the affected responses. If there are
    more than `max_broadcast_keys` duplicate ids, all rows are deduplicated after `decode` instead.
    """
    require_columns(responses, RESPONSE_SCHEMA.names, "checking responses")
    df = responses.select(*RESPONSE_SCHEMA.names)
    id_counts = df.groupBy("response_id").count()
    duplicate_ids = id_counts.filter(col("count") > 1).select("response_id")
    if duplicate_ids.count() > max_broadcast_keys:
        return decode(df).distinct()
    broadcast_ids = broadcast(duplicate_ids)
    return decode(
        anti_join(df, broadcast_ids).unionByName(
            semi_join(df, broadcast_ids).distinct()
        )
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed `coins` to valid responses and a rejection `reason` to invalid ones.

    A valid response has status 200 and a body that is one non-empty JSON array of objects. It is
    parsed once; only rejected bodies are reparsed, to tell malformed JSON from a schema mismatch.
    """
    parsed = col("_parsed")
    coins = get(parsed, 0)
    is_object_array = (get(get(parsed, 1), 0)["id"] == _sentinel_id()) & forall(
        coins, isnotnull
    )
    is_valid_json = get(_parse_with_sentinel(STRING), 1) == _sentinel_json()
    status, body = col("status_code"), col("body")
    reason = (
        when(status.isNull(), "no_response")
        .when(status != HTTP_OK, "bad_status")
        .when(is_object_array, when(size(coins) == 0, "no_coins"))
        .when(body.isNull() | body.rlike(r"^[ \t\r\n]*\z"), "empty_body")
        .when(is_valid_json, "wrong_shape")
        .otherwise("malformed_json")
    )
    parse_expr = when(
        status == HTTP_OK, _parse_with_sentinel(ArrayType(PAYLOAD_STRING_SCHEMA))
    )
    # explode() blocks predicate pushdown, which would duplicate the JSON parsing in later filters.
    return (
        responses.withColumn("_parsed", explode(array(parse_expr)))
        .withColumns({"reason": reason, "coins": when(is_object_array, coins)})
        .drop("_parsed")
    )


def failed_responses(validated_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their body and rejection reason."""
    return validated_df.filter(col("reason").isNotNull()).drop("coins")


def extract_quotes(validated_df: DataFrame) -> DataFrame:
    """Explode each valid response into one typed bronze row per coin, keeping `response_id`."""
    timestamped_df = add_ingestion_timestamp(validated_df, col("fetched_at"))
    coins = timestamped_df.select("response_id", SNAPSHOT_COL, inline("coins"))
    return conform_to_schema(coins, BRONZE_SCHEMA, by=["response_id"])
