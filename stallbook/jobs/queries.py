"""Named queries that dry-run the write jobs against a scratch target and read the result back.

For jobs that maintain a history, the queries replay the reporting month's runs, using the
``prior_`` tables for the earlier ones. They preview the output of a schedule before it is pointed
at the real target.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallbook.config import DEFAULT_CONFIG, ReportConfig
from stallbook.jobs import backfill, export, publish
from stallbook.jobs.intake import DumpStore
from stallbook.jobs.net_lines import write_net_lines
from stallbook.jobs.outputs import FINISHED, OutputTables
from stallbook.jobs.product_merge import ProductTable
from stallbook.operators.frames import union_by_name
from stallbook.periods import date_in_month, shift_month
from stallbook.plans.marketplace import Marketplace, read_prior_and_current_dumps
from stallbook.storage.month_table import MonthPartitionedTable
from stallbook.storage.scratch import checkpoint, create_scratch_folder


class SimulatedFailure(Exception):
    """Raised to interrupt a publication deliberately and test its recovery."""


def publish_month(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish the reporting month and return the audit summary."""
    market = Marketplace.read(spark, data_dir, config)
    return publish.publish_month(market, create_scratch_folder(spark, "publish"))


def strict_publish_gate(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish the reporting month only if all checks pass, and return the check results."""
    market = Marketplace.read(spark, data_dir, config)
    return publish.publish_if_clean(market, create_scratch_folder(spark, "gate"))


def write_month_snapshot(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Replay the runs up to and including the current one, and return the stored reports."""
    target = create_scratch_folder(spark, "reports")
    for run in _build_month_runs(spark, data_dir, config)[:-1]:
        publish.write_month_snapshot(run, target)
    return OutputTables(spark, target).reports.read()


def upsert_manager_kpi(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the recent-listing sales history after the next month's first run."""
    target = create_scratch_folder(spark, "history")
    for run in _build_month_runs(spark, data_dir, config):
        publish.upsert_manager_kpi(run, target)
    return OutputTables(spark, target).manager_history.read()


def upsert_order_count(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the order count history after the next month's first run."""
    target = create_scratch_folder(spark, "history")
    for run in _build_month_runs(spark, data_dir, config):
        publish.upsert_order_count(run, target)
    return OutputTables(spark, target).order_history.read()


def publish_after_stop(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Test recovery by failing a run between the report and history writes, then rerunning it.

    Returns the per-manager summary of the outputs ``before`` that run and ``after`` the rerun.
    """
    target = create_scratch_folder(spark, "drill")
    outputs = OutputTables(spark, target)
    _, prior, current, _ = _build_month_runs(spark, data_dir, config)

    def summarize_stage(stage: str) -> DataFrame:
        return outputs.summary_by_manager(config.month).select(
            lit(stage).alias("stage"), "*"
        )

    def fail_after_report(written_table: MonthPartitionedTable) -> None:
        if written_table == outputs.reports:
            raise SimulatedFailure

    publish.publish_month(prior, target)
    before_df = checkpoint(summarize_stage("before"))
    with suppress(SimulatedFailure):
        publish.publish_month(current, target, on_written=fail_after_report)
    if outputs.state(config.month) != FINISHED:
        publish.publish_month(current, target)
    return before_df.unionByName(summarize_stage("after"))


def export_publication(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish the reporting month and the previous one, then export and read back every cell."""
    market = Marketplace.read(spark, data_dir, config)
    target = create_scratch_folder(spark, "publish")
    destination = create_scratch_folder(spark, "export")
    for month in config.period:
        publish.publish_month(
            market.with_config(run_date=date_in_month(month, config.cutoff_day)), target
        )
    export.export_publication(spark, target, destination, config.month, config.managers)
    return export.read_exported_cells(spark, destination)


def accept_complete_dump(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return validation results for the prior dump, the current dump and a resent prior dump."""
    _, prior, current, _ = _build_month_runs(spark, data_dir, config)
    resent = prior.with_config(run_date=config.run_date + timedelta(days=1))
    store = DumpStore(spark, create_scratch_folder(spark, "dumps"))
    dumps = prior, current, resent
    return union_by_name(
        *(store.offer(dump.open_table, dump.config.run_date) for dump in dumps)
    )


def backfill_scorecards(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Backfill and return the scorecards for the reporting month and the 12 months before it."""
    market = Marketplace.read(spark, data_dir, config)
    target = create_scratch_folder(spark, "backfill")
    return backfill.backfill_scorecards(market, target, *_past_year_range(config))


def backfill_kpi_histories(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Backfill and return both KPIs for the reporting month and the 12 months before it."""
    market = Marketplace.read(spark, data_dir, config)
    target = create_scratch_folder(spark, "backfill")
    return backfill.backfill_kpi_histories(market, target, *_past_year_range(config))


def net_lines_by_month(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write the typed sales table, partitioned by month, and read it back."""
    market = Marketplace.read(spark, data_dir, config)
    return write_net_lines(market, create_scratch_folder(spark, "net-lines")).read()


def merge_product_dump(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the product table after loading the prior dump and merging in the current one."""
    prior, current = read_prior_and_current_dumps(spark, data_dir, config)
    table = ProductTable(spark, create_scratch_folder(spark, "products"))
    table.load(prior.products)
    table.merge(current.products)
    return table.read()


def _build_month_runs(
    spark: SparkSession, data_dir: str, config: ReportConfig
) -> list[Marketplace]:
    """Build the inputs for four runs: prior month-end, mid-month, current and next month-start."""
    prior, current = read_prior_and_current_dumps(spark, data_dir, config)
    cutoff_date = date_in_month(config.month, config.cutoff_day)
    return [
        prior.with_config(run_date=cutoff_date - timedelta(days=1)),
        prior.with_config(run_date=cutoff_date + timedelta(days=10)),
        current,
        current.with_config(
            run_date=date_in_month(shift_month(config.month, 1), config.cutoff_day)
        ),
    ]


def _past_year_range(config: ReportConfig) -> tuple[str, str]:
    return shift_month(config.month, -12), config.month
