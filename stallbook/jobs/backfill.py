"""Backfill a range of months in a single pass over the dump, rather than one run per month.

Each month partition in the range is fully overwritten and all others are left unchanged, so an
interrupted backfill can be completed by rerunning it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallbook.jobs.outputs import OutputTables
from stallbook.periods import month_range
from stallbook.plans.kpis import order_count_by_month, recent_listing_sales_by_month
from stallbook.plans.marketplace import Marketplace
from stallbook.plans.scorecard import scorecards_by_month
from stallbook.session import run_concurrently


def backfill_scorecards(
    market: Marketplace, target: str, first: str, last: str
) -> DataFrame:
    """Write the scorecards for every month from ``first`` to ``last`` and read them back."""
    table = OutputTables(market.spark, target).scorecards
    months = month_range(first, last)
    table.replace_months(scorecards_by_month(market, first, last), months)
    return table.read(*months)


def backfill_kpi_histories(
    market: Marketplace, target: str, first: str, last: str
) -> DataFrame:
    """Write both KPIs for months ``first`` to ``last`` and read them back, joined by month."""
    outputs = OutputTables(market.spark, target)
    months = month_range(first, last)
    manager_history = outputs.manager_history
    order_history = outputs.order_history
    manager_kpi = recent_listing_sales_by_month(market, first, last)
    order_count = order_count_by_month(market, first, last)
    run_concurrently(
        market.spark,
        [
            lambda: manager_history.replace_months(manager_kpi, months),
            lambda: order_history.replace_months(order_count, months),
        ],
    )
    return manager_history.read(*months).join(
        order_history.read(*months), "report_month"
    )
