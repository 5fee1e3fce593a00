"""Dashboard views derived from the gold top table, and therefore from its rounded values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    format_string,
    lit,
    min_by,
    rint,
    row_number,
    when,
)

from marketlayers.functions.formatting import format_percent, format_usd, to_billions
from marketlayers.operators.gold import TIE_BREAKERS
from marketlayers.operators.ranking import market_cap_order
from marketlayers.schema import CHANGE_24H

# Tickers whose prices appear in the dashboard's headline metrics.
HEADLINE_SYMBOLS = ("BTC", "ETH")

# Display names for the dashboard table's columns.
HEADINGS = {
    "name": "Name",
    "symbol": "Symbol",
    "price_usd": "Price (USD)",
    "market_cap_usd": "Market Cap",
    "change_24h": "24h Change %",
}


def _ensure_position(top_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `position` using the gold sort order if the table was stored without it."""
    if "position" in top_df.columns:
        return top_df
    rank_window = Window.partitionBy(*by).orderBy(*market_cap_order(*TIE_BREAKERS))
    return top_df.withColumn("position", row_number().over(rank_window))


def _gainer_count() -> Column:
    return count_if(col(CHANGE_24H) > 0)


def _mean_change_hundredths() -> Column:
    """Return the mean change in hundredths. Summing whole numbers avoids floating-point error."""
    return avg(rint(col(CHANGE_24H) * 100))


def _price_of(symbol: str) -> Column:
    return min_by("current_price", when(col("symbol") == symbol, col("position")))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` rows of any layer by market cap. Other columns break remaining ties."""
    other_cols = [
        name for name in df.columns if name not in ("market_cap", *TIE_BREAKERS)
    ]
    return df.orderBy(*market_cap_order(*TIE_BREAKERS, *other_cols)).limit(n)


def price_by_symbol(
    top_df: DataFrame, symbols: Sequence[str] = HEADLINE_SYMBOLS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the price of the highest-ranked coin per ticker, omitting tickers not in `top_df`."""
    return (
        _ensure_position(top_df, by)
        .filter(col("symbol").isin(*symbols))
        .groupBy(*by, "symbol")
        .agg(min_by("current_price", "position").alias("current_price"))
    )


def count_gainers(top_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count gainers and total coins. A null change counts only towards the total."""
    return top_df.groupBy(*by).agg(
        _gainer_count().alias("gainers"), count("*").alias("total")
    )


def mean_top_change(top_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the unweighted mean of the non-null 24-hour changes."""
    return top_df.groupBy(*by).agg(
        (_mean_change_hundredths() / 100).alias("avg_change")
    )


def headline_figures(top_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the headline metrics as numbers, for time series charts."""
    top_df = _ensure_position(top_df, by)
    return top_df.groupBy(*by).agg(
        *(
            _price_of(symbol).alias(f"{symbol.lower()}_price")
            for symbol in HEADLINE_SYMBOLS
        ),
        _gainer_count().alias("gainers"),
        count("*").alias("top_rows"),
        (_mean_change_hundredths() / 100).alias("avg_change"),
    )


def headline_metrics(top_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format the headline metrics. The mean rounds half-even to two decimals and keeps its sign."""
    top_df = _ensure_position(top_df, by)
    return top_df.groupBy(*by).agg(
        *(
            format_usd(_price_of(symbol), 2).alias(f"{symbol.lower()}_price")
            for symbol in HEADLINE_SYMBOLS
        ),
        format_string("%s / %s", _gainer_count(), count("*")).alias("gainers"),
        format_percent(rint(_mean_change_hundredths()) / 100).alias("avg_change"),
    )


def market_cap_series(
    top_df: DataFrame, n: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the market cap chart series for the top `n` coins."""
    billions = to_billions(col("market_cap")).alias("market_cap_billions")
    top_n_df = _ensure_position(top_df, by).filter(col("position") <= n)
    return top_n_df.select(*by, "position", "name", billions)


def change_series(top_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the 24-hour change chart series, including null changes."""
    return _ensure_position(top_df, by).select(*by, "position", "symbol", CHANGE_24H)


def chart_bars(top_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Union both chart series into one table with a row per bar."""

    def build_bars(chart: str, series: DataFrame) -> DataFrame:
        return series.toDF(*by, "position", "label", "bar_value").select(
            lit(chart).alias("chart"), "*"
        )

    market_cap_bars = build_bars(
        "market_cap_billions", market_cap_series(top_df, by=by)
    )
    return market_cap_bars.unionByName(
        build_bars("change_24h", change_series(top_df, by))
    )


def format_table_rows(top_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format the table values as strings. Prices show four decimals although gold stores two."""
    return _ensure_position(top_df, by).select(
        *by,
        "position",
        "name",
        "symbol",
        format_usd(col("current_price"), 4).alias("price_usd"),
        format_usd(col("market_cap"), 0).alias("market_cap_usd"),
        format_percent(col(CHANGE_24H)).alias("change_24h"),
    )


def display_table(top_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the formatted table sorted by position, with display column names."""
    formatted_df = format_table_rows(top_df, by).orderBy(*by, "position")
    return formatted_df.drop("position").withColumnsRenamed(HEADINGS)
