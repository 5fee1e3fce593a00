"""Build the dashboard views from the latest stored gold data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlayers.operators import views
from marketlayers.schema import SUMMARY_SCHEMA
from marketlayers.sources.files import read_collected_top
from marketlayers.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dashboard:
    """Views of one top 20 snapshot. Without gold data, they are empty and `has_gold` is False."""

    top: DataFrame
    has_gold: bool

    @classmethod
    def load(cls, lake: Lake) -> Dashboard:
        top = lake.read_latest_gold("top20")
        return cls(lake.top20.read([]), False) if top is None else cls(top, True)

    @classmethod
    def of_collector(cls, spark: SparkSession, path: str) -> Dashboard:
        """Load the dashboard from gold data in a collector's own date-partitioned layout."""
        top = read_collected_top(spark, path)
        if top is None:
            log.warning("%s holds no gold top 20", path)
            return cls(spark.createDataFrame([], SUMMARY_SCHEMA), False)
        return cls(top, True)

    def headline(self) -> DataFrame:
        return views.headline_metrics(self.top)

    def charts(self) -> DataFrame:
        return views.chart_bars(self.top)

    def rows(self) -> DataFrame:
        return views.format_table_rows(self.top)

    def table(self) -> DataFrame:
        return views.display_table(self.top)
