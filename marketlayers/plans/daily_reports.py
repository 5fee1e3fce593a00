"""Publish the daily reports without rescanning the full history.

These reports depend only on each coin's daily close (its last quote of the day). The closes are
stored with bronze column names, so the reports run on them unchanged. Each run reads the latest
days of bronze once instead of scanning the full table for every report.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlayers.analytics import (
    attribution,
    coins,
    correlation,
    market,
    prices,
    trends,
)
from marketlayers.functions.times import iso_text
from marketlayers.operators.bronze import filter_fetched_since
from marketlayers.operators.keys import anti_join
from marketlayers.operators.ranking import max_per_group
from marketlayers.operators.revisions import QUOTE_KEY
from marketlayers.operators.series import get_valid_quotes
from marketlayers.plans.late_quotes import get_revised_history
from marketlayers.quality import completeness
from marketlayers.schema import (
    BRONZE_SCHEMA,
    CHANGE_24H,
    SNAPSHOT_COL,
    build_schema,
    require_columns,
)
from marketlayers.sources.lake import Lake
from marketlayers.sources.table import Table, in_one_folder

log = logging.getLogger(__name__)

DAILY_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "period_returns": prices.period_returns,
    "rolling_price_statistics": prices.rolling_statistics,
    "filled_daily_prices": prices.filled_daily_prices,
    "exponential_trend_signals": trends.trend_signals,
    "daily_market_breadth": market.breadth,
    "market_concentration": market.concentration,
    "market_cap_attribution": attribution.market_cap_attribution,
    "daily_top_movers": market.top_movers,
    "daily_rank_changes": market.rank_changes,
    "spells_in_top20": market.spells_in_top,
    "price_index_of_top20": market.price_index,
    "capped_index_weights": market.capped_weights,
    "cap_tier_transitions": market.tier_transitions,
    "listing_cohort_survival": coins.cohort_survival,
    "tracked_coin_correlations": correlation.tracked_correlations,
    "correlation_spanning_tree": correlation.correlation_tree,
    "coin_market_beta": correlation.market_beta,
    "daily_market_coverage": completeness.market_coverage,
}

_CLOSE_COLUMNS = (SNAPSHOT_COL, "id", "current_price", "market_cap", CHANGE_24H)


def closing_quotes_table(lake: Lake) -> Table:
    """Return the daily closes table, which holds the last valid quote per coin and day."""
    schema = build_schema(
        **{name: BRONZE_SCHEMA[name].dataType for name in _CLOSE_COLUMNS}
    )
    return lake.table("gold/closes", schema, sort_by=["id"])


def _find_days_missing_bronze(
    bronze: DataFrame, lake: Lake, since: date | None
) -> list[str]:
    """Return days with late quotes whose bronze data is known to exist but absent from `bronze`."""
    if not lake.deliveries.exists():
        return []
    table = closing_quotes_table(lake)
    deliveries = lake.deliveries.read_since(since)
    missing_days = set(table.folders_of(deliveries)).difference(
        table.folders_of(bronze)
    )
    bronze_closes = anti_join(table.read(missing_days), deliveries.select(*QUOTE_KEY))
    return sorted(
        missing_days & {*table.folders_of(bronze_closes), *lake.bronze.folders()}
    )


def store_closes(bronze: DataFrame, lake: Lake, since: date | None = None) -> Table:
    """Rebuild the closes for the days in `bronze`, applying the late quotes merged so far.

    `bronze` must contain complete days. Other days are rebuilt only if they consist entirely of
    late quotes.

    Days before `since` are not read and keep their closes, so `since` must cover every day that has
    received files or revisions since the last run. The first run always processes all days.
    """
    require_columns(bronze, _CLOSE_COLUMNS, "the closes")
    table = closing_quotes_table(lake)
    table_exists = table.exists()
    since = since if table_exists else None
    skipped_days = _find_days_missing_bronze(
        filter_fetched_since(bronze, since), lake, since
    )
    revised = get_revised_history(bronze, lake, since).filter(
        ~table.folder_name().isin(skipped_days)
    )
    order_cols = ["observed_at", "price", "market_cap", "change_24h"]
    closes = max_per_group(get_valid_quotes(revised), ["id", "day"], order_cols).select(
        iso_text("observed_at").alias(SNAPSHOT_COL),
        "id",
        col("price").alias("current_price"),
        "market_cap",
        col("change_24h").alias(CHANGE_24H),
    )
    table.rebuild(closes, table.folders_of(revised) if table_exists else [])
    return table


def publish_reports(
    lake: Lake, names: Collection[str] = tuple(DAILY_REPORTS)
) -> dict[str, Table]:
    """Rebuild the `reports/<name>` table for each named report from the stored closes."""
    closes = closing_quotes_table(lake).read()
    tables = {}
    for name in names:
        report = DAILY_REPORTS[name](closes)
        tables[name] = lake.table(
            f"reports/{name}", report.schema, in_one_folder, sort_by=()
        )
        tables[name].rebuild(report)
        log.info("published %s", tables[name].path)
    return tables
