"""Seller analytics for online marketplaces. Folders may be any URI that Spark can reach."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.catalog import discover_queries
from stallbook.config import LISTED_STATUSES, NET_LINE_STATUSES, ReportConfig
from stallbook.errors import DataQualityError
from stallbook.jobs.backfill import backfill_kpi_histories, backfill_scorecards
from stallbook.jobs.daily import run_daily
from stallbook.jobs.export import export_publication
from stallbook.jobs.intake import DumpStore
from stallbook.jobs.net_lines import write_net_lines
from stallbook.jobs.outputs import OutputTables
from stallbook.jobs.product_merge import ProductTable
from stallbook.jobs.publish import publish_if_clean, publish_month
from stallbook.periods import checked_month
from stallbook.plans.marketplace import Marketplace
from stallbook.session import build_session
from stallbook.sources.ingest import EXTRACT_NAMES, ingest_extracts
from stallbook.sources.tables import read_table
from stallbook.storage.files import child_path
from stallbook.streaming import totals
from stallbook.streaming.clock import ClockRule
from stallbook.streaming.job import StreamJob, read_table_stream
from stallbook.streaming.landing import OrderLandingStream
from stallbook.streaming.month_close import MonthCloseStream
from stallbook.streaming.recent_sales import RecentListingSalesStream

logger = logging.getLogger("stallbook")

EXIT_DATA_QUALITY_ERROR = 3

STREAMS = {
    "seller-gmv": totals.SellerGmvStream,
    "order-count": totals.OrderCountStream,
    "shop-listings": totals.ShopListingsStream,
    "manager-daily-gmv": totals.ManagerDailyGmvStream,
    "recent-listing-sales": RecentListingSalesStream,
    "month-close": MonthCloseStream,
}

_ARGUMENTS = {
    "source": {"help": "folder of raw extracts"},
    "tables": {"help": "folder of <table>.parquet"},
    "target": {"help": "folder of the outputs"},
    "folder": {"help": "folder for the files"},
    "month": {"type": checked_month, "help": "yyyy-MM"},
    "first": {"type": checked_month, "help": "first month, as yyyy-MM"},
    "last": {"type": checked_month, "help": "last month, as yyyy-MM"},
    "job": {"choices": list(STREAMS)},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "--managers": {
        "nargs": "+",
        "required": True,
        "help": "names of the managers to report on",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "picks the month (default: today)",
    },
    "--cutoff-day": {
        "type": int,
        "default": 5,
        "help": "day on which a month starts reporting",
    },
    "--listed-statuses": {"nargs": "+", "default": LISTED_STATUSES},
    "--net-line-statuses": {"nargs": "+", "default": NET_LINE_STATUSES},
    "--strict": {
        "action": "store_true",
        "help": "stop at the first fault in the input",
    },
    "--gate": {
        "action": "store_true",
        "help": "count all faults, and publish only without any",
    },
    "--names": {"nargs": "+", "default": EXTRACT_NAMES, "help": "extracts to land"},
    "--also-land": {
        "nargs": "+",
        "default": (),
        "help": "extracts to land besides the report's",
    },
    "--lookup": {
        "help": "ISO-8859-1 manager lookup (default: AM_id.csv in the source)"
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--files-per-batch": {"type": int, "help": "leave further files to the next batch"},
    "--state-partitions": {
        "type": int,
        "help": "set by the first run (default: as for shuffles)",
    },
    "--prune": {
        "action": "store_true",
        "help": "remove this run's versions once superseded",
    },
    "--not-after": {
        "type": date.fromisoformat,
        "help": "later order dates close no month",
    },
    "--max-age-days": {
        "type": int,
        "default": 7,
        "help": "age allowed of a table's newest row",
    },
    "--min-share": {
        "type": float,
        "default": 0.98,
        "help": "least size against the stored table",
    },
    "--output": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
    "--side-outputs": {
        "help": "folder for a query's faults, quarantine, sketches or evaluation"
    },
}
_REPORT_OPTIONS = [
    "--managers",
    "--run-date",
    "--cutoff-day",
    "--listed-statuses",
    "--net-line-statuses",
]
_STREAM_OPTIONS = ["--every", "--files-per-batch"]
_STATE_OPTIONS = ["--state-partitions", "--prune", "--not-after"]


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw extracts into Parquet tables."""
    ingest_extracts(
        spark, args.source, args.target, args.names, strict=args.strict
    ).show(100)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Ingest the raw extracts and publish the monthly report."""
    config = _build_config(args)
    run_daily(
        spark,
        args.source,
        args.target,
        config,
        lookup=args.lookup,
        also_land=args.also_land,
    )
    OutputTables(spark, args.target).receipt(config.month).show()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the monthly report from Parquet tables."""
    result = (publish_if_clean if args.gate else publish_month)(
        _load_marketplace(spark, args), args.target
    )
    result.show()
    if args.gate and not result.first().published:
        raise DataQualityError("a check failed, so nothing was published")


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the scorecards and KPI histories for a range of months."""
    for job in (backfill_scorecards, backfill_kpi_histories):
        job(_load_marketplace(spark, args), args.target, args.first, args.last)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export a published report and both KPI histories as CSV for spreadsheets."""
    export_publication(spark, args.target, args.folder, args.month, args.managers)


def accept(spark: SparkSession, args: Namespace) -> None:
    """Store a dump as report input if it passes freshness and volume checks, and print its path."""
    store = DumpStore(spark, args.target)
    load_table = partial(read_table, spark, args.tables, verify=True)
    thresholds = args.max_age_days, args.min_share
    check_results = store.offer(
        load_table, args.run_date or date.today(), *thresholds, load_table("managers")
    )
    if not check_results.first().accepted:
        raise DataQualityError(
            "the dump is stale or has shrunk, so the stored one stays"
        )
    print(store.versions.current())


def net_lines(spark: SparkSession, args: Namespace) -> None:
    """Write net order lines to a typed table partitioned by month."""
    write_net_lines(_load_marketplace(spark, args), args.target)


def merge_products(spark: SparkSession, args: Namespace) -> None:
    """Merge a full product dump into the stored product table."""
    ProductTable(spark, args.target).merge(
        read_table(spark, args.tables, "products", verify=True)
    )


def land_orders(spark: SparkSession, args: Namespace) -> None:
    """Ingest order files as they arrive in a directory."""
    job = OrderLandingStream(
        spark, args.source, args.target, files_per_batch=args.files_per_batch
    )
    job.start(args.every).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates its output as new order line and product files arrive."""

    def open_table(table_name: str) -> DataFrame:
        if table_name in ("order_lines", "products"):
            table_path = child_path(args.tables, f"{table_name}.parquet")
            return read_table_stream(
                spark, table_path, table_name, args.files_per_batch
            )
        return read_table(spark, args.tables, table_name, verify=True)

    job = _create_stream_job(Marketplace(spark, _build_config(args), open_table), args)
    job.start(args.every, args.state_partitions, args.prune).awaitTermination()
    show(spark, args)


def show(spark: SparkSession, args: Namespace) -> None:
    """Show a streaming job's stored output for the run date, whether or not the job is running."""
    _create_stream_job(Marketplace.of(spark, _build_config(args)), args).read().show()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    query_fn = discover_queries()[args.name]
    options = {"config": _build_config(args), "side_outputs": args.side_outputs}
    supported_params = options.keys() & inspect.signature(query_fn).parameters
    if args.side_outputs and "side_outputs" not in supported_params:
        raise SystemExit(f"{args.name} has no side outputs")
    result = query_fn(
        spark, args.tables, **{name: options[name] for name in supported_params}
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


_COMMANDS: dict[Callable[[SparkSession, Namespace], None], list[str]] = {
    ingest: ["source", "target", "--names", "--strict"],
    daily: [
        "source",
        "target",
        *_REPORT_OPTIONS,
        "--lookup",
        "--also-land",
        "--strict",
    ],
    publish: ["tables", "target", *_REPORT_OPTIONS, "--strict", "--gate"],
    backfill: ["tables", "target", "first", "last", *_REPORT_OPTIONS],
    export: ["target", "month", "folder", "--managers"],
    accept: ["tables", "target", "--run-date", "--max-age-days", "--min-share"],
    net_lines: ["tables", "target", *_REPORT_OPTIONS],
    merge_products: ["tables", "target"],
    land_orders: ["source", "target", *_STREAM_OPTIONS],
    stream: [
        "job",
        "tables",
        "target",
        *_REPORT_OPTIONS,
        *_STREAM_OPTIONS,
        *_STATE_OPTIONS,
    ],
    show: ["job", "target", *_REPORT_OPTIONS],
    query: [
        "name",
        "tables",
        *_REPORT_OPTIONS,
        "--strict",
        "--output",
        "--side-outputs",
    ],
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser(prog="stallbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, strict=False, not_after=None)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Data quality errors are not retryable, so they have a dedicated exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except DataQualityError as error:
        logger.error("%s", error)
        return EXIT_DATA_QUALITY_ERROR
    return 0


def _build_config(args: Namespace) -> ReportConfig:
    return ReportConfig(
        run_date=args.run_date or date.today(),
        managers=tuple(args.managers),
        cutoff_day=args.cutoff_day,
        listed_statuses=tuple(args.listed_statuses),
        net_line_statuses=tuple(args.net_line_statuses),
        strict=args.strict,
    )


def _create_stream_job(market: Marketplace, args: Namespace) -> StreamJob:
    if STREAMS[args.job] is MonthCloseStream:
        return MonthCloseStream(
            market, args.target, ClockRule(not_after=args.not_after)
        )
    return STREAMS[args.job](market, args.target)


def _load_marketplace(spark: SparkSession, args: Namespace) -> Marketplace:
    return Marketplace.read(spark, args.tables, _build_config(args), verify=True)
