"""Named queries for the monthly report, run against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallbook.config import DEFAULT_CONFIG, ReportConfig
from stallbook.plans import faults, kpis, listings, run_calendar, sales, scorecard
from stallbook.plans.marketplace import Marketplace
from stallbook.session import run_concurrently
from stallbook.storage.scratch import checkpoint, create_scratch_folder


def shop_scorecard(
    spark: SparkSession,
    data_dir: str,
    config: ReportConfig = DEFAULT_CONFIG,
    side_outputs: str | None = None,
) -> DataFrame:
    """Build the monthly scorecard for managed shops, in report order.

    Data quality violations are written to the ``faults`` table under ``side_outputs``, which
    defaults to a scratch directory.
    """
    market = Marketplace.read(spark, data_dir, config)
    faults.enforce_checks(market)
    output_dir = side_outputs or create_scratch_folder(spark, "scorecard")
    scorecard_df, _ = run_concurrently(
        spark,
        [
            lambda: checkpoint(scorecard.unordered_scorecard(market)),
            lambda: faults.write_violations(market, output_dir),
        ],
    )
    return scorecard.sort_by_first_listing(scorecard_df)


def shop_report(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the scorecard with row numbers and values formatted for display."""
    market = Marketplace.read(spark, data_dir, config)
    faults.enforce_checks(market)
    return scorecard.shop_report(market)


def recent_listing_sales(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each manager's sales in the last two months of products listed in those months."""
    market = Marketplace.read(spark, data_dir, config)
    faults.enforce_checks(market, faults.MANAGER_KPI_CHECKS)
    return kpis.recent_listing_sales(market)


def monthly_order_count(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count all marketplace orders in the reporting month, net of cancellations."""
    market = Marketplace.read(spark, data_dir, config)
    faults.enforce_checks(market, faults.ORDER_COUNT_CHECKS)
    return kpis.monthly_order_count(market)


def pivot_manager_kpi(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot the recent-listing sales into a single row with one string column per manager."""
    kpi = recent_listing_sales(spark, data_dir, config)
    kpi_with_month = kpi.withColumn("report_month", lit(config.month))
    return kpis.pivot_manager_kpi(kpi_with_month, config.managers)


def keep_first_listing(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each shop's earliest listing."""
    return listings.keep_first_listing(
        Marketplace.read(spark, data_dir, config).listings
    )


def count_per_order(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count sales and non-null SKUs, sellers and amounts per order in the reporting month."""
    return sales.count_per_order(Marketplace.read(spark, data_dir, config).month_sales)


def reporting_calendar(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Map each trading day to the reporting month for a run on that day."""
    market = Marketplace.read(spark, data_dir, config)
    return run_calendar.reporting_calendar(market.order_lines, config.cutoff_day)


def seller_gmv_monthly(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each seller's one-month and two-month GMV over the full history."""
    return sales.seller_gmv_monthly(Marketplace.read(spark, data_dir, config).sales)


def shop_listings_monthly(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count new listings per shop and month over the full history."""
    return listings.shop_listings_monthly(
        Marketplace.read(spark, data_dir, config).listings
    )
