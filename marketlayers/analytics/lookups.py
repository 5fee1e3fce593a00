"""Price lookups by ticker, and metrics on the lookup requests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    upper,
)

from marketlayers.functions.times import (
    ingested_at,
    seconds_between,
    utc_date,
    week_start,
)
from marketlayers.operators.as_of import as_of_join
from marketlayers.operators.silver import build_silver


def get_prices_as_of(lookups: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the latest price as of each request's timestamp, or null if there is none.

    The requested symbol must match the upper-cased ticker exactly. If coins share a ticker in a
    snapshot, ties are broken by largest market cap, then smallest id, then highest price.
    """
    # The minimum struct implements the tie-break; `~cap` reverses the order without overflow.
    quote = struct(
        bitwise_not("market_cap").alias("cap"),
        isnull("id").alias("unnamed"),
        "id",
        (-col("current_price")).alias("price"),
        col("asked_at").alias("quoted_at"),
    )
    quotes = (
        build_silver(bronze)
        .withColumn("asked_at", ingested_at())
        .withColumn("fact", quote)
    )
    return as_of_join(lookups, quotes, "symbol", "asked_at").select(
        "lookup_id",
        "symbol",
        "asked_at",
        "fact.id",
        (-col("fact.price")).alias("current_price"),
        "fact.quoted_at",
    )


def compute_service_levels(
    lookups: DataFrame, bronze: DataFrame, max_age_seconds: int = 300
) -> DataFrame:
    """Count the requests per day that returned a fresh price, a stale price or no price.

    A `malformed` request has a null or non-uppercase ticker, so it can never match a quote. An
    `unquoted` request precedes its ticker's first quote, or names a ticker that was never quoted.
    """
    quote_age = seconds_between("quoted_at", "asked_at")
    symbol = col("symbol")
    is_malformed = symbol.isNull() | (symbol != upper(symbol))
    return (
        get_prices_as_of(lookups, bronze)
        .groupBy(utc_date("asked_at").alias("day"))
        .agg(
            count("*").alias("requests"),
            count_if(quote_age <= max_age_seconds).alias("fresh"),
            count_if(quote_age > max_age_seconds).alias("stale"),
            count_if(quote_age.isNull() & ~is_malformed).alias("unquoted"),
            count_if(quote_age.isNull() & is_malformed).alias("malformed"),
            avg(quote_age).alias("mean_age_seconds"),
            F.max(quote_age).alias("greatest_age_seconds"),
        )
    )


def find_popular_symbols(lookups: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find each week's most requested tickers using a frequent-items sketch.

    Tickers with at least `min_share` of the week's requests are always reported, and those below
    half of it never are. The sketch size is independent of ticker cardinality, and its error is
    less than a tenth of `min_share`.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    frequent_items = call_function(
        "approx_top_k", upper("symbol"), lit(top_k), lit(max_items_tracked)
    )
    return (
        lookups.filter(col("symbol").isNotNull())
        .groupBy(week_start(utc_date("asked_at")).alias("week_start"))
        .agg(frequent_items.alias("frequent"), count("*").alias("week_lookups"))
        .select("week_start", inline("frequent"), "week_lookups")
        .withColumnsRenamed({"item": "symbol", "count": "estimated_lookups"})
        .filter(col("estimated_lookups") >= threshold * col("week_lookups"))
    )
