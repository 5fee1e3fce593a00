"""Feed quality checks: schema drift, column profiles, duplicates, collection gaps and freshness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    get,
    lag,
    length,
    lit,
    map_keys,
    map_values,
    percentile_approx,
    posexplode,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from marketlayers.functions.numbers import nan_to_null
from marketlayers.functions.times import (
    HOUR,
    floor_micros,
    ingested_at,
    ingestion_day,
    micros_between,
    seconds_between,
    utc_date,
)
from marketlayers.operators.bronze import conform_to_schema
from marketlayers.operators.keys import prefilter_by_keys
from marketlayers.operators.responses import validate_responses, deduplicate_responses
from marketlayers.operators.series import global_period_window
from marketlayers.operators.silver import blank_nans, build_silver
from marketlayers.operators.skew import stage_with_sized_shuffles
from marketlayers.schema import PAYLOAD_SCHEMA, SNAPSHOT_COL, STRING

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

AGE_QUANTILES = {"p50_age": 0.5, "p90_age": 0.9, "p99_age": 0.99}


def _parse_with_string_markers(body: Column) -> Column:
    """Parse a payload into an array of string maps, prefixing every JSON string with "$".

    Without the prefix, 5 and "5" would parse to the same value. Field names are prefixed too.
    """
    marked_body = regexp_replace(body, _JSON_STRING_PATTERN, r'"\$$1"')
    return from_json(marked_body, "array<map<string,string>>")


def _json_type(marked_value: Column) -> Column:
    first_char = substring(marked_value, 1, 1)
    return (
        when(marked_value.isNull(), "null")
        .when(first_char == "$", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(nan_to_null(marked_value.try_cast("double") % 1) != 0, "fraction")
        .otherwise("integer")
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report the JSON types observed per day for each top-level field in the valid responses.

    A known field missing from an object is reported as 'absent'. A duplicate key within an object
    is counted once, using its last value.
    """
    valid_responses = validate_responses(deduplicate_responses(responses)).filter(
        col("reason").isNull()
    )
    objects = valid_responses.select(
        utc_date("fetched_at").alias("day"),
        "response_id",
        explode(_parse_with_string_markers(col("body"))).alias("fields"),
    )
    # Reverse each object's keys and append the known fields. A key's first occurrence then indexes
    # its last value, and an index past the end of the values means the field is absent.
    known_fields = lit([f"${name}" for name in PAYLOAD_SCHEMA.names])
    field_arrays = objects.withColumns(
        {
            "names": concat(reverse(map_keys("fields")), known_fields),
            "values": reverse(map_values("fields")),
        }
    )
    position = col("place")
    json_type = when(position < size("values"), _json_type(get("values", position)))
    return (
        field_arrays.select("*", posexplode("names").alias("place", "name"))
        .filter(array_position("names", col("name")) == position + 1)
        .groupBy(
            "day",
            substr("name", lit(2)).alias("field"),
            json_type.otherwise("absent").alias("json_type"),
            array_contains(known_fields, col("name")).alias("is_known"),
        )
        .agg(
            count("*").alias("objects"),
            count_distinct("response_id").alias("responses"),
        )
    )


def _value_counts(df: DataFrame, field: StructField) -> DataFrame:
    """Return a column's daily value counts, with `length` for strings and `number` otherwise."""
    value = col(field.name)
    is_string = field.dataType == STRING
    return (
        df.groupBy("day", value)
        .count()
        .select(
            "day",
            lit(field.name).alias("column_name"),
            "count",
            value.isNull().alias("is_missing"),
            # Cast after grouping, since distinct longs can map to the same double.
            (
                length(value).alias("length")
                if is_string
                else value.cast("double").alias("number")
            ),
        )
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile each payload column per day: missing count, exact distinct count, min and max.

    Most numeric values are unique, so the aggregation state is about as large as the row count.
    Each column is therefore scanned and aggregated in separate tasks, scaled to the number of rows.
    """
    quotes = blank_nans(conform_to_schema(bronze, by=[SNAPSHOT_COL])).withColumn(
        "day", ingestion_day()
    )
    value_counts = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (_value_counts(quotes, field) for field in PAYLOAD_SCHEMA),
    )
    is_missing = col("is_missing")
    profile = value_counts.groupBy("day", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_missing, col("count")).otherwise(0)).alias("missing"),
        count_if(~is_missing).alias("distinct_values"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.max("length").alias("max_length"),
    )
    return stage_with_sized_shuffles(profile, bronze.count(), "column-profile")


def find_duplicate_coins(bronze: DataFrame) -> DataFrame:
    """Find coins that are duplicated within a snapshot and so counted more than once in gold.

    `variants` is 1 for exact duplicates. Key hashes are counted first, so full rows are compared
    only where a hash repeats.
    """
    hashed = bronze.filter(col("id").isNotNull()).withColumn(
        "_hash", xxhash64(SNAPSHOT_COL, "id")
    )
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    variants = (
        prefilter_by_keys(hashed, duplicate_hashes)
        .groupBy(SNAPSHOT_COL, *PAYLOAD_SCHEMA.names)
        .count()
    )
    return (
        variants.groupBy(SNAPSHOT_COL, "id")
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
            F.min(nan_to_null("current_price")).alias("lowest_price"),
            F.max(nan_to_null("current_price")).alias("highest_price"),
        )
        .filter(col("copies") > 1)
    )


def find_collection_gaps(bronze: DataFrame, hours: int = 1) -> DataFrame:
    """Find consecutive snapshots more than `hours` apart, with the row counts of both.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last snapshot
    of each bucket need to be sorted.
    """
    snapshots = (
        bronze.groupBy(SNAPSHOT_COL).count().select(ingested_at().alias("at"), "count")
    )
    snapshot = struct("at", "count")
    buckets = snapshots.groupBy(floor_micros("at", hours * HOUR).alias("period")).agg(
        F.min(snapshot).alias("first"), F.max(snapshot).alias("last")
    )
    return (
        buckets.withColumn("before", lag("last").over(global_period_window("period")))
        .filter(micros_between("before.at", "first.at") > hours * HOUR)
        .select(
            col("before.at").alias("gap_start"),
            col("first.at").alias("gap_end"),
            seconds_between("before.at", "first.at").alias("gap_seconds"),
            col("before.count").alias("rows_before"),
            col("first.count").alias("rows_after"),
        )
    )


def quote_age_quantiles(bronze: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute daily quantiles of silver quote age at fetch time, in seconds.

    The quantiles are approximated with a mergeable sketch, with a rank error of at most `rank_error`.
    """
    ages = build_silver(bronze).select(
        ingestion_day().alias("day"),
        seconds_between("last_updated", ingested_at()).alias("age"),
    )
    quantiles = percentile_approx(
        "age", list(AGE_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        ages.groupBy("day")
        .agg(
            count("age").alias("quotes"),
            *(quantiles[i].alias(name) for i, name in enumerate(AGE_QUANTILES)),
            F.max("age").alias("max_age"),
        )
        .filter(col("quotes") > 0)
    )
