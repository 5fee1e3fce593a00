"""Analytics reports over a directory of input tables.

Price reports use quotes that pass cleaning and have a coin id. A coin's *observation* is its
highest price in one fetch, and its *close* is its last quote of a UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlayers.analytics import (
    attribution,
    coins,
    correlation,
    lookups,
    market,
    prices,
    splits,
    trends,
)
from marketlayers.sources.inputs import BRONZE_QUOTES, PRICE_LOOKUPS
from marketlayers.sources.lake import Lake


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily, weekly and monthly OHLC candles for each coin.

    Weeks start on Monday. Periods without an observation have no candle.
    """
    return prices.build_candles(BRONZE_QUOTES.read(spark, data_dir))


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-day, 7-day and 30-day returns for each close from the price history.

    The feed often omits its own weekly change. Returns are in percent, and are null unless the coin
    has a close on the exact lookback date.
    """
    return prices.period_returns(BRONZE_QUOTES.read(spark, data_dir))


def rolling_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day and 30-day moving averages and annualised volatility for each coin.

    Windows span calendar days, and missing days are skipped. Volatility is the standard deviation
    of daily log returns over 30 days.
    """
    return prices.rolling_statistics(BRONZE_QUOTES.read(spark, data_dir))


def trailing_24h_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with its trailing 24-hour high and low and an all-time-high flag.

    The window includes the current observation and excludes one exactly 24 hours old. An all-time
    high must exceed every earlier price of the coin.
    """
    return prices.compute_trailing_range(BRONZE_QUOTES.read(spark, data_dir))


def filled_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gapless daily series per coin by forward-filling the last close.

    Charts and joins on date need a row for every day. `days_stale` is the age of the filled values,
    and the series ends at the coin's last close.
    """
    return prices.filled_daily_prices(BRONZE_QUOTES.read(spark, data_dir))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted closes and mark the days on which a split occurred.

    Without adjustment, a 100-for-1 split appears as a 99% loss in returns and drawdowns.
    """
    return splits.adjust_prices_for_splits(BRONZE_QUOTES.read(spark, data_dir))


def time_weighted_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP) for each coin.

    Polling is bursty, which would bias a simple mean. `covered_seconds` is how much of the day had
    a known price. A price expires after 24 hours.
    """
    return prices.time_weighted_daily_price(BRONZE_QUOTES.read(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and when it recovered.

    Drawdown is a fraction of the peak. Recovery is the first later price at or above the peak. A
    coin that never declined has a drawdown of 0 and null dates.
    """
    return prices.max_drawdown(BRONZE_QUOTES.read(spark, data_dir))


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a coin traded at least five times its baseline volume.

    The baseline is the median of the previous 30 days, at least ten of which must have a volume.
    """
    return prices.find_volume_surges(BRONZE_QUOTES.read(spark, data_dir))


def dollar_peg_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find depeg episodes of dollar-pegged coins.

    A coin is pegged if it has at least ten prices and 70% are within a cent of a dollar. An episode
    lasts while the price deviates by more than two cents.
    """
    return prices.find_dollar_peg_breaks(BRONZE_QUOTES.read(spark, data_dir))


def exponential_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two exponential moving averages and the relative strength index for each close.

    The EMAs span 12 and 26 closes. RSI is smoothed gains as a percentage of smoothed gains plus
    losses over 14 closes. Missing days are skipped.
    """
    return trends.trend_signals(BRONZE_QUOTES.read(spark, data_dir))


def daily_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth: size, gainers, losers and typical change.

    Gold covers a single fetch, and the dashboard only its top 20. This report counts every coin
    once, at its close. A coin is a gainer if its change is positive after the dashboard's rounding.
    """
    return market.breadth(BRONZE_QUOTES.read(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily market share of the largest coin, the top 10 and the top 20.

    This shows how much of the market the dashboard's top 20 covers. The result also includes the
    Herfindahl index (sum of squared shares) and the number of coins that make up 99% of the market.
    """
    return market.concentration(BRONZE_QUOTES.read(spark, data_dir))


def market_cap_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the daily change in total market cap to price, supply, entries and exits.

    The total also drops when a sweep misses coins, so this separates coverage gaps from real
    declines: total = previous total + price effect + supply effect + entries - exits.
    """
    return attribution.market_cap_attribution(BRONZE_QUOTES.read(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day.

    All coins are ranked by the feed's 24-hour change at their close.
    """
    return market.top_movers(BRONZE_QUOTES.read(spark, data_dir))


def daily_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily market cap rank and its day-over-day change.

    Ties are broken by id, so ranks are unique. The change is null if the coin had no close on the
    previous calendar day.
    """
    return market.rank_changes(BRONZE_QUOTES.read(spark, data_dir))


def spells_in_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each coin entered and left the top 20.

    Membership is based on daily closes. A day with no collected data does not end an interval.
    """
    return market.spells_in_top(BRONZE_QUOTES.read(spark, data_dir))


def price_index_of_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cap-weighted price index of the top 20, rebalanced daily.

    The base value is 1000. Constituents and weights come from the previous market day to avoid
    look-ahead bias.
    """
    return market.price_index(BRONZE_QUOTES.read(spark, data_dir))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily index weights for the whole market, capped at ten percent per coin.

    Uncapped market cap weights are dominated by one coin. Excess weight is redistributed
    proportionally until no coin exceeds the cap.
    """
    return market.capped_weights(BRONZE_QUOTES.read(spark, data_dir))


def cap_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly transitions between market cap tiers, including entries and exits.

    A coin's last quote of the week sets its tier: large from a billion dollars, mid from ten
    million, and small otherwise.
    """
    return market.tier_transitions(BRONZE_QUOTES.read(spark, data_dir))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers shared by several coins on the same day, and the coin each resolves to.

    A ticker lookup resolves to the largest coin. The runner-up shows how ambiguous the match is.
    """
    return coins.symbol_collisions(BRONZE_QUOTES.read(spark, data_dir))


def coin_label_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each coin's ticker and name.

    The table supports point-in-time label lookups. A label that reappears starts a new version,
    and the current version has a null `valid_to`.
    """
    bronze = BRONZE_QUOTES.read(spark, data_dir)
    return coins.write_label_history(bronze, Lake(spark, root)).read()


def listing_cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coins in each weekly listing cohort that are still quoted in later weeks.

    A coin that returns after a gap is counted again. Weeks with no surviving coins are included.
    """
    return coins.cohort_survival(BRONZE_QUOTES.read(spark, data_dir))


def approx_distinct_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct coin counts per day, trailing week and month, and to date.

    This tracks the growth of market coverage. The estimates have a standard error below 1%.
    """
    return coins.estimate_distinct_coins(BRONZE_QUOTES.read(spark, data_dir))


def coin_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that refer to the same asset by matching logos and labels.

    This preserves an asset's history when its id changes. A shared ticker alone is not a match.
    Each group is identified by its smallest id.
    """
    return coins.build_identity_groups(BRONZE_QUOTES.read(spark, data_dir))


def tracked_coin_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily returns for the 100 largest coins.

    Each pair is measured over its overlapping days and needs at least 20. The correlation is null
    if either coin's return is constant over those days.
    """
    return correlation.tracked_correlations(BRONZE_QUOTES.read(spark, data_dir))


def correlation_spanning_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the spanning tree of the strongest correlations among the 100 largest coins.

    This reduces the matrix to at most 99 edges, which can be plotted as a graph of the market.
    """
    return correlation.correlation_tree(BRONZE_QUOTES.read(spark, data_dir))


def coin_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's market beta from daily returns.

    The market return is weighted by previous-day market cap. A coin needs at least 20 returns.
    """
    return correlation.market_beta(BRONZE_QUOTES.read(spark, data_dir))


def approx_comoving_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of coins with nearly identical returns, such as bridged tokens.

    These duplicates inflate the total market cap. The daily returns of every reported pair have a
    cosine similarity of at least 0.9, and each true pair is found with at least 99% probability.
    """
    return correlation.find_correlated_coins(BRONZE_QUOTES.read(spark, data_dir))


def price_lookups_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price request to the price as of its request time.

    The match is the ticker's latest silver quote at or before the request, regardless of age.
    """
    requests = PRICE_LOOKUPS.read(spark, data_dir)
    return lookups.get_prices_as_of(requests, BRONZE_QUOTES.read(spark, data_dir))


def lookup_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price requests per day that returned a fresh price, a stale price or none.

    Freshness uses the dashboard's five-minute threshold. A high stale count means the requested
    tickers are not polled often enough.
    """
    requests = PRICE_LOOKUPS.read(spark, data_dir)
    return lookups.compute_service_levels(requests, BRONZE_QUOTES.read(spark, data_dir))


def approx_popular_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most requested tickers for each week.

    These are candidates for the dashboard headline. Matching is case-insensitive, and every ticker
    with at least 1% of the week's requests is included.
    """
    return lookups.find_popular_symbols(PRICE_LOOKUPS.read(spark, data_dir))
