"""Quality checks on the listing of the object store that the collector uploads its layers to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    format_string,
    lead,
    lit,
    regexp_replace,
    struct,
    when,
)

from marketlayers.functions.times import (
    date_parts,
    dates_between,
    ingested_at,
    iso_text,
    seconds_between,
)
from marketlayers.operators.as_of import as_of_join
from marketlayers.operators.series import global_period_window
from marketlayers.runtime import staged

# Object key patterns for each layer's data files, in the order a run writes the layers.
_DATE_PARTITION_PATTERN = r"year=(?!0000)(\d{4})/month=(\d{2})/day=(\d{2})"
_PARQUET_FILE_PATTERN = r"[^/]*\.parquet\z"
LAYER_KEY_PATTERNS = {
    "bronze": rf"^bronze/{_DATE_PARTITION_PATTERN}/{_PARQUET_FILE_PATTERN}",
    "silver": rf"^silver/{_DATE_PARTITION_PATTERN}/{_PARQUET_FILE_PATTERN}",
    "top20": rf"^gold/{_DATE_PARTITION_PATTERN}/top20/{_PARQUET_FILE_PATTERN}",
    "market_stats": rf"^gold/{_DATE_PARTITION_PATTERN}/market_stats/{_PARQUET_FILE_PATTERN}",
}


def filter_data_files(objects: DataFrame) -> DataFrame:
    """Filter the listing to data files, adding each file's `layer` and partition `day`."""
    key = col("object_key")
    layer = coalesce(
        *(
            when(key.rlike(pattern), name)
            for name, pattern in LAYER_KEY_PATTERNS.items()
        )
    )
    day = regexp_replace(
        key, rf"(?s)^[a-z]+/{_DATE_PARTITION_PATTERN}/.*", "$1-$2-$3"
    ).try_cast("date")
    return objects.withColumns({"layer": layer, "day": day}).dropna(
        subset=["layer", "day"]
    )


def compare_latest_gold_files(objects: DataFrame) -> DataFrame:
    """Compare the file with the greatest key to the latest upload, per gold table and day.

    Each run adds a randomly named file to the day's partition, so a reader that picks the greatest
    key often gets a stale file.
    """
    key = col("object_key")
    modified_at = col("last_modified")
    daily_files = (
        filter_data_files(objects.filter(key.startswith("gold/")))
        .groupBy(col("layer").alias("gold_table"), "day")
        .agg(
            count("*").alias("files"),
            F.max(struct(key, modified_at)).alias("loaded"),
            F.max(struct(modified_at, key)).alias("newest"),
        )
    )
    return daily_files.select(
        "gold_table",
        "day",
        "files",
        col("loaded.object_key").alias("loaded_key"),
        col("newest.object_key").alias("newest_key"),
        (col("loaded.last_modified") < col("newest.last_modified")).alias("is_stale"),
        (col("day") == F.max("day").over(Window.partitionBy("gold_table"))).alias(
            "is_current"
        ),
    )


def find_missing_layer_days(objects: DataFrame) -> DataFrame:
    """Count files per layer for each day in the stored range and report the first missing layer."""
    count_cols = {layer: f"{layer}_files" for layer in LAYER_KEY_PATTERNS}
    daily_counts = (
        filter_data_files(objects)
        .groupBy("day")
        .agg(
            *(
                count_if(col("layer") == layer).alias(name)
                for layer, name in count_cols.items()
            ),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )
    # Fill date gaps by expanding each stored day up to the day before the next one.
    end_date = coalesce(date_sub(lead("day").over(global_period_window()), 1), "day")
    all_days = daily_counts.withColumn("until", end_date).withColumn(
        "date", explode(dates_between("day", "until"))
    )
    has_files = col("date") == col("day")
    metrics = (
        when(has_files, col(name)).otherwise(0).alias(name)
        for name in (*count_cols.values(), "total_bytes")
    )
    first_missing = coalesce(
        *(when(col(name) == 0, layer) for layer, name in count_cols.items())
    )
    return all_days.select(col("date").alias("day"), *metrics).withColumn(
        "first_missing", first_missing
    )


def compute_publication_delays(objects: DataFrame) -> DataFrame:
    """Compute the daily latency from bronze uploads to the next gold top 20 publication.

    This is a lower bound on dashboard latency. `waiting_files` counts files with no later gold yet.
    """
    layer = col("layer")
    uploaded_at = col("last_modified")
    listing = staged(
        filter_data_files(objects).select(layer, "day", uploaded_at), "data-files"
    )
    # All files share a constant join key, which is split like any other skewed key.
    files = listing.withColumn("store", lit("lake"))
    uploads = files.filter(layer == "bronze")
    publications = files.filter(layer == "top20").withColumn("fact", uploaded_at)
    delay_seconds = seconds_between(uploaded_at, "fact")
    return (
        as_of_join(uploads, publications, "store", "last_modified", forwards=True)
        .groupBy("day")
        .agg(
            count("*").alias("bronze_files"),
            count_if(delay_seconds.isNull()).alias("waiting_files"),
            avg(delay_seconds).alias("mean_wait_seconds"),
            F.max(delay_seconds).alias("longest_wait_seconds"),
        )
    )


def _is_in_date_partition(timestamp_col: str) -> Column:
    parts = date_parts(iso_text(timestamp_col)).values()
    partition_prefix = format_string("bronze/year=%s/month=%s/day=%s/", *parts)
    return col("object_key").startswith(partition_prefix)


def reconcile_bronze(bronze: DataFrame, objects: DataFrame) -> DataFrame:
    """Find bronze files that are 'unlisted', have 'no_rows', or are 'misfiled' under another day."""
    key = col("object_key")
    files = objects.filter(key.startswith("bronze/") & key.endswith(".parquet"))
    file_stats = bronze.groupBy("object_id").agg(
        count("*").alias("row_count"),
        F.min(ingested_at()).alias("first_ingested_at"),
        F.max(ingested_at()).alias("last_ingested_at"),
    )
    problem = (
        when(key.isNull(), "unlisted")
        .when(col("row_count").isNull(), "no_rows")
        .when(
            ~(
                _is_in_date_partition("first_ingested_at")
                & _is_in_date_partition("last_ingested_at")
            ),
            "misfiled",
        )
    )
    return (
        file_stats.join(files, "object_id", "full")
        .select(
            "object_id", problem.alias("problem"), key, "row_count", "first_ingested_at"
        )
        .filter(col("problem").isNotNull())
        .fillna({"row_count": 0})
    )
