"""Silver layer: valid bronze rows, typed and normalised. Cleaning requires no shuffle."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, count_if, isnan, lit, upper, when

from marketlayers.functions.numbers import convert, nan_to_null
from marketlayers.functions.times import (
    TimestampLike,
    to_timestamp_column,
    iso_text,
    parse_iso,
)
from marketlayers.schema import CHANGE_24H, SILVER_SCHEMA, require_columns

# Rows with a null or NaN in any of these columns are dropped.
REQUIRED_COLUMNS = ("current_price", "market_cap")
# These columns are cast to their silver types, regardless of source type.
MEASURES = ("current_price", "market_cap", "total_volume", CHANGE_24H)


def _floating_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def _has_value(df: DataFrame, name: str) -> Column:
    is_not_null = col(name).isNotNull()
    return is_not_null & ~isnan(name) if name in _floating_columns(df) else is_not_null


def _cast_to_silver_type(df: DataFrame, name: str) -> Column:
    return convert(col(name), df.schema[name].dataType, SILVER_SCHEMA[name].dataType)


def drop_incomplete(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null or NaN in a required column. Supports Parquet predicate pushdown."""
    return df.filter(
        reduce(operator.and_, (_has_value(df, c) for c in required), lit(True))
    )


def cast_numerics(df: DataFrame) -> DataFrame:
    """Cast price and change to double, and truncate market cap and volume to long.

    Values that cannot be converted become null.
    """
    return df.withColumns({name: _cast_to_silver_type(df, name) for name in MEASURES})


def keep_positive_prices(df: DataFrame) -> DataFrame:
    """Keep rows with a positive price. NaN is excluded explicitly, since NaN > 0 in Spark."""
    return df.filter((col("current_price") > 0) & ~isnan("current_price"))


def blank_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns so it cannot propagate to aggregates."""
    return df.withColumns({name: nan_to_null(name) for name in _floating_columns(df)})


def uppercase_symbol(df: DataFrame) -> DataFrame:
    return df.withColumns({"symbol": upper("symbol")})


def parse_last_updated(df: DataFrame) -> DataFrame:
    """Parse the feed's `last_updated` timestamp. Invalid values become null and the row is kept."""
    if dict(df.dtypes)["last_updated"] == "timestamp":
        return df
    return df.withColumns(
        {"last_updated": parse_iso(col("last_updated").cast("string"))}
    )


def stamp_processed(df: DataFrame, at: TimestampLike = None) -> DataFrame:
    """Add the run's UTC processing timestamp to every row."""
    return df.withColumns(
        {
            "silver_processed_at": concat(
                iso_text(to_timestamp_column(at)), lit("+00:00")
            )
        }
    )


def build_silver(bronze_df: DataFrame, at: TimestampLike = None) -> DataFrame:
    """Clean batch or streaming bronze data, preserving duplicates, null ids and extra columns.

    Incomplete rows are dropped before casting and invalid prices after. A non-numeric price
    therefore drops the row, while a non-numeric market cap becomes null and the row is kept.
    """
    require_columns(bronze_df, [*MEASURES, "symbol", "last_updated"], "silver")
    return (
        bronze_df.transform(drop_incomplete)
        .transform(cast_numerics)
        .transform(keep_positive_prices)
        .transform(blank_nans)
        .transform(uppercase_symbol)
        .transform(parse_last_updated)
        .transform(stamp_processed, at)
    )


def _drop_reason(bronze_df: DataFrame) -> Column:
    return (
        when(~_has_value(bronze_df, "current_price"), "missing_price")
        .when(~_has_value(bronze_df, "market_cap"), "missing_market_cap")
        .when(_cast_to_silver_type(bronze_df, "current_price") > 0, None)
        .otherwise("price_not_positive")
    )


def passes_cleaning(bronze_df: DataFrame) -> Column:
    """Return a predicate that is true for bronze rows that pass all cleaning rules."""
    return _drop_reason(bronze_df).isNull()


def nullify_dropped_rows(bronze_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the silver id, price, market cap and change, set to null for rows that fail cleaning.

    Aggregations ignore these nulls, but a `by` key with no valid rows still keeps its group.
    """
    columns = ("id", "current_price", "market_cap", CHANGE_24H)
    typed_df = blank_nans(
        cast_numerics(bronze_df.withColumn("_kept", passes_cleaning(bronze_df)))
    )
    return typed_df.select(*by, *(when(col("_kept"), col(c)).alias(c) for c in columns))


def get_dropped_quotes(bronze_df: DataFrame) -> DataFrame:
    """Return the rejected bronze rows unchanged, with the first rule they fail as `reason`."""
    return bronze_df.withColumn("reason", _drop_reason(bronze_df)).filter(
        col("reason").isNotNull()
    )


def layer_row_counts(bronze_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows before and after cleaning, and the rows dropped by each rule, in one pass."""
    reason = _drop_reason(bronze_df)
    return bronze_df.groupBy(*by).agg(
        count("*").alias("bronze_rows"),
        count_if(reason.isin("missing_price", "missing_market_cap")).alias(
            "incomplete_rows"
        ),
        count_if(reason == "price_not_positive").alias("bad_price_rows"),
        count_if(reason.isNull()).alias("silver_rows"),
    )
