"""Publish a month's shop report and update both KPI histories.

Outputs are keyed by reporting month. The first run for a month creates its partition, regardless
of the day, and later runs overwrite it until the reporting month rolls over on the next month's
cutoff day.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from stallbook.jobs.outputs import FINISHED, STARTED, OutputTables
from stallbook.operators.frames import create_literal_df
from stallbook.plans import faults
from stallbook.plans.kpis import monthly_order_count, recent_listing_sales
from stallbook.plans.marketplace import Marketplace
from stallbook.plans.scorecard import shop_report
from stallbook.session import run_concurrently
from stallbook.storage.month_table import MonthPartitionedTable, WriteStats
from stallbook.storage.scratch import checkpoint

logger = logging.getLogger(__name__)

QUALITY_CHECK_SCHEMA = (
    "check_name string, offenders bigint, passed boolean, published boolean"
)


def write_month_snapshot(market: Marketplace, target: str) -> WriteStats:
    """Write only the shop report, overwriting the month's partition."""
    faults.enforce_checks(market)
    return _store(
        OutputTables(market.spark, target).reports, shop_report(market), market
    )


def upsert_manager_kpi(market: Marketplace, target: str) -> WriteStats:
    """Upsert only the month's recent-listing sales into their history table."""
    faults.enforce_checks(market, faults.MANAGER_KPI_CHECKS)
    history_table = OutputTables(market.spark, target).manager_history
    return _store(history_table, recent_listing_sales(market), market)


def upsert_order_count(market: Marketplace, target: str) -> WriteStats:
    """Upsert only the month's order count into its history table."""
    faults.enforce_checks(market, faults.ORDER_COUNT_CHECKS)
    return _store(
        OutputTables(market.spark, target).order_history,
        monthly_order_count(market),
        market,
    )


def publish_month(
    market: Marketplace,
    target: str,
    on_written: Callable[[MonthPartitionedTable], None] | None = None,
) -> DataFrame:
    """Publish the report and both KPIs, and return an audit summary read back from ``target``.

    All three results are computed before any is written, so a failed computation leaves the
    previous publication intact. If the run fails between writes, :meth:`OutputTables.state` stays
    ``STARTED`` and a rerun is enough to recover. ``on_written`` is called with each written table.

    Order lines and shops are scanned once, and the small subset shared by the results is
    materialized. Products need a second scan, since a shop's first listing can be of any age.
    """
    market, lines_df, products_df = run_concurrently(
        market.spark,
        [
            market.with_shops_assigned,
            lambda: checkpoint(faults.filter_recent_or_invalid_lines(market)),
            lambda: checkpoint(faults.filter_recent_or_invalid_products(market)),
        ],
    )
    recent_market = market.with_tables(order_lines=lines_df, products=products_df)
    faults.enforce_checks(recent_market)
    outputs = OutputTables(market.spark, target)
    month = market.config.month
    report_df, manager_kpi_df, order_count_df, _ = run_concurrently(
        market.spark,
        [
            lambda: shop_report(market.with_tables(order_lines=lines_df)),
            lambda: checkpoint(recent_listing_sales(recent_market)),
            lambda: checkpoint(monthly_order_count(recent_market)),
            lambda: faults.write_violations(recent_market, target),
        ],
    )
    outputs.mark(month, STARTED)
    for table, df in [
        (outputs.reports, report_df),
        (outputs.manager_history, manager_kpi_df),
        (outputs.order_history, order_count_df),
    ]:
        _store(table, df, market)
        if on_written:
            on_written(table)
    outputs.mark(month, FINISHED)
    return outputs.receipt(month)


def publish_if_clean(market: Marketplace, target: str) -> DataFrame:
    """Run all data quality checks, publish only if they all pass, and return each check's result.

    Unlike strict mode, which fails fast on the first violation, this reports the violation count
    of every check. If any check fails, ``target`` is left untouched.
    """
    violation_counts = dict(faults.check_results(market).collect())
    published = False
    if any(violation_counts.values()):
        logger.warning("Not publishing %s: %s", market.config.month, violation_counts)
    else:
        publish_month(market.with_config(strict=False), target)
        published = (
            OutputTables(market.spark, target).state(market.config.month) == FINISHED
        )
    result_rows = [
        (c, violation_counts[c], violation_counts[c] == 0, published)
        for c in faults.ALL_CHECKS
    ]
    return create_literal_df(market.spark, QUALITY_CHECK_SCHEMA, result_rows)


def _store(
    table: MonthPartitionedTable, df: DataFrame, market: Marketplace
) -> WriteStats:
    stats = table.replace_month(df, market.config.month)
    logger.info(
        "Wrote %d rows, %d cells for %s to %s", *stats, market.config.month, table.path
    )
    return stats
