"""Run the batch jobs, streams and reports. Paths may be any URI that Spark can access."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlayers.catalog import QUERIES
from marketlayers.plans.audit import (
    AuditFailedError,
    find_inconsistent_days,
    rebuild_days,
)
from marketlayers.plans.catch_up import catch_up
from marketlayers.plans.compaction import CompactionMismatchError, compact
from marketlayers.plans.daily_reports import (
    DAILY_REPORTS,
    publish_reports,
    store_closes,
)
from marketlayers.plans.dashboard import Dashboard
from marketlayers.plans.ingest import ingest
from marketlayers.plans.late_quotes import merge_into_silver, restate_gold
from marketlayers.plans.refresh import StepFailedError, refresh_layers
from marketlayers.plans.transform import transform_snapshot
from marketlayers.schema import (
    RESPONSE_SCHEMA,
    SNAPSHOT_COL,
    STORED_OBJECT_SCHEMA,
    MissingColumnsError,
    build_schema,
)
from marketlayers.session import build_session
from marketlayers.sources.files import (
    IncompatibleColumnsError,
    read_with_schema_drift,
    read_last_upload,
    read_payload_responses,
)
from marketlayers.sources.inputs import BRONZE_QUOTES, stream_parquet
from marketlayers.sources.lake import Lake, NoBronzeError
from marketlayers.sources.table import ForeignTableError
from marketlayers.streaming import (
    alerts,
    coverage,
    layers,
    statistics,
    updates,
    uploads,
)

log = logging.getLogger("marketlayers")

# Streams that read only bronze and accept it in any order.
_BRONZE_STREAMS = {
    "market-stats": statistics.start_market_stats,
    "top20": layers.start_live_board,
    "updates": updates.start_distinct_updates,
    "candles": updates.start_hourly_candles,
    "alerts": alerts.start_price_alerts,
    "coverage": coverage.start_coverage,
}

# Errors with self-explanatory messages, logged without a traceback.
_EXPECTED_ERRORS = (
    AuditFailedError,
    CompactionMismatchError,
    ForeignTableError,
    IncompatibleColumnsError,
    MissingColumnsError,
    NoBronzeError,
    StepFailedError,
)


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.payloads:
        return read_payload_responses(spark, args.payloads)
    return spark.read.parquet(args.responses)


def _read_bronze(lake: Lake, args: Namespace) -> DataFrame:
    return (
        read_with_schema_drift(lake.spark, args.bronze)
        if args.bronze
        else lake.bronze.read()
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest saved responses and refresh silver and gold."""
    refresh_layers(_read_responses(spark, args), Lake(spark, args.lake))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Write saved responses to bronze and quarantine the failed ones."""
    ingest(_read_responses(spark, args), Lake(spark, args.lake))


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Transform the lake's latest snapshot, or the snapshot of the latest file in --bronze."""
    lake = Lake(spark, args.lake)
    latest_bronze = (
        read_last_upload(spark, args.bronze)
        if args.bronze
        else lake.read_latest_bronze()
    )
    transform_snapshot(
        latest_bronze, latest_bronze.agg(F.max(SNAPSHOT_COL)).first()[0], lake
    )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Transform all pending snapshots, for a backfill or after a restart."""
    lake = Lake(spark, args.lake)
    catch_up(_read_bronze(lake, args), lake)


def _merge_late(spark: SparkSession, args: Namespace) -> None:
    """Merge late quotes into silver and restate the affected gold data."""
    lake = Lake(spark, args.lake)
    deliveries = spark.read.parquet(args.deliveries)
    merge_into_silver(deliveries, lake)
    bronze = (
        _read_bronze(lake, args) if args.bronze else lake.bronze.read_around(deliveries)
    )
    restate_gold(deliveries, bronze, lake)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Reconcile silver and gold values against bronze and the late quotes."""
    lake = Lake(spark, args.lake)
    bronze = _read_bronze(lake, args)
    days = find_inconsistent_days(bronze, lake, args.since)
    if days and args.repair:
        rebuild_days(bronze, lake, days)
        days = find_inconsistent_days(bronze, lake, days[0])
    if days:
        raise AuditFailedError(
            f"the layers differ from bronze on {', '.join(map(str, days))}"
        )
    log.info("silver and gold agree with bronze")


def _report(spark: SparkSession, args: Namespace) -> None:
    """Update the daily closes and publish the daily reports from them."""
    lake = Lake(spark, args.lake)
    store_closes(_read_bronze(lake, args), lake, args.since)
    publish_reports(lake, args.only or DAILY_REPORTS)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write and verify a copy of bronze compacted by day, then merge silver's revisions."""
    lake = Lake(spark, args.lake)
    bronze = (
        read_with_schema_drift(spark, args.bronze, schema=None)
        if args.bronze
        else lake.bronze.read()
    )
    log.info("compacted bronze is in %s", compact(bronze, lake).path)
    lake.silver.fold()


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the headline, chart data and table for the latest gold snapshot."""
    if args.gold:
        dashboard = Dashboard.of_collector(spark, args.gold)
    else:
        dashboard = Dashboard.load(Lake(spark, args.lake))
    if dashboard.has_gold:
        for view in (
            dashboard.headline(),
            dashboard.charts().orderBy("chart", "position"),
            dashboard.table(),
        ):
            view.show(30, truncate=40)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a table by streaming the Parquet files that arrive in --source."""
    lake = Lake(spark, args.lake)
    bronze_schema = build_schema(BRONZE_QUOTES.columns, lake.bronze.schema)
    if args.name == "ingest":
        responses = stream_parquet(spark, args.source, RESPONSE_SCHEMA)
        query = layers.start_ingest(responses, lake, args.interval)
    else:
        bronze = stream_parquet(spark, args.source, bronze_schema)
        query = _BRONZE_STREAMS[args.name](bronze, lake, args.interval)
    query.awaitTermination()


def _watch_uploads(spark: SparkSession, args: Namespace) -> None:
    """Join incoming bronze files with storage notifications and record late uploads."""
    bronze = stream_parquet(spark, args.source, BRONZE_QUOTES.columns)
    notifications = stream_parquet(spark, args.notices, STORED_OBJECT_SCHEMA)
    lake = Lake(spark, args.lake)
    uploads.start_upload_delays(
        bronze, notifications, lake, args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a directory of input tables; write the result or print the first rows."""
    query = QUERIES[args.name]
    query_kwargs = (
        {"root": args.lake} if "root" in inspect.signature(query).parameters else {}
    )
    result = query(spark, args.data, **query_kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def _format_listing(name: str | None) -> str:
    if name:
        return inspect.getdoc(QUERIES[name])
    return "\n".join(
        f"{key:32}{query.__doc__.splitlines()[0]}" for key, query in QUERIES.items()
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="marketlayers", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--lake", required=True, help="the root folder of the stored layers"
        )
        return subparser

    for job_parser in (add_job("refresh", _refresh), add_job("ingest", _ingest)):
        source_group = job_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--responses", help="saved responses, as Parquet")
        source_group.add_argument(
            "--payloads", help="saved bodies, as a JSON file per fetch"
        )

    bronze_parsers = [
        add_job("transform", _transform),
        add_job("catch-up", _catch_up),
        add_job("compact", _compact),
    ]
    merge = add_job("merge-late", _merge_late)
    merge.add_argument("--deliveries", required=True, help="late quotes, as Parquet")
    audit = add_job("audit", _audit)
    report = add_job("report", _report)
    audit.add_argument(
        "--repair", action="store_true", help="rebuild the days that differ"
    )
    report.add_argument(
        "--only",
        nargs="+",
        choices=DAILY_REPORTS,
        metavar="name",
        help="some of: %(choices)s",
    )
    for job_parser in (audit, report):
        job_parser.add_argument(
            "--since", type=date.fromisoformat, help="the first day to read"
        )
    for job_parser in (*bronze_parsers, merge, audit, report):
        job_parser.add_argument(
            "--bronze", help="bronze files to read in place of the lake's own"
        )

    dashboard_group = add_command("dashboard", _dashboard).add_mutually_exclusive_group(
        required=True
    )
    dashboard_group.add_argument("--lake", help="the root folder of the stored layers")
    dashboard_group.add_argument(
        "--gold", help="the gold folder that another collector wrote"
    )

    stream = add_job("stream", _stream)
    watch = add_job("watch-uploads", _watch_uploads)
    stream.add_argument("name", choices=["ingest", *_BRONZE_STREAMS])
    watch.add_argument("--notices", required=True, help="where storage notices arrive")
    for job_parser in (stream, watch):
        job_parser.add_argument(
            "--source", required=True, help="where responses or bronze arrive"
        )
        job_parser.add_argument(
            "--interval", help='like "5 minutes"; without it, stop when caught up'
        )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("--data", required=True, help="the folder of input tables")
    query.add_argument(
        "--lake", help="where a job or stream keeps its tables; scratch by default"
    )
    query.add_argument("--out", help="a new folder for the result, as Parquet")
    listing = subparsers.add_parser("list", help="Name every query, or explain one.")
    listing.add_argument("name", nargs="?", choices=QUERIES, metavar="name")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_listing(args.name))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
