"""Named query entry points that run each analysis on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics import estimates, managers, orders, products, sellers, shops
from stallbook.config import DEFAULT_CONFIG, ReportConfig
from stallbook.periods import shift_month
from stallbook.plans.marketplace import Marketplace
from stallbook.storage.scratch import create_scratch_folder


def manager_portfolio(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return monthly metrics per account manager, counting each seller once."""
    market = Marketplace.read(spark, data_dir, config)
    return managers.manager_portfolio(market.with_shops_assigned())


def top_shops_per_manager(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each manager's top 20 shops by GMV, with their rank in the previous month."""
    return managers.top_shops_per_manager(Marketplace.read(spark, data_dir, config))


def gmv_rollup_by_shop_type(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up managed shop counts and GMV by manager, shop type and pro type."""
    return managers.gmv_rollup_by_shop_type(Marketplace.read(spark, data_dir, config))


def recent_listing_sell_through(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the sell-through rate of each managed shop's recent listings."""
    return shops.recent_listing_sell_through(Marketplace.read(spark, data_dir, config))


def dormant_managed_shops(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return managed shops with no new listings or sales in the last two months."""
    return shops.dormant_managed_shops(Marketplace.read(spark, data_dir, config))


def days_to_first_sale(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the days from first listing to first sale for each managed shop."""
    return shops.days_to_first_sale(Marketplace.read(spark, data_dir, config))


def shop_commission(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each managed shop's attributed sales and commission for the reporting month."""
    return shops.shop_commission(Marketplace.read(spark, data_dir, config))


def shop_cohort_activity(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return monthly shop retention by first-listing cohort."""
    return shops.shop_cohort_activity(Marketplace.read(spark, data_dir, config))


def linked_shop_groups(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Group shops linked by shared owner or uploader accounts."""
    return shops.linked_shop_groups(Marketplace.read(spark, data_dir, config))


def top_unmanaged_sellers(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the top 100 sellers by GMV among those without a reported account manager."""
    return sellers.top_unmanaged_sellers(Marketplace.read(spark, data_dir, config))


def seller_cancellation_rates(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each seller's monthly cancellation rate on paid lines, with the marketplace rate."""
    return sellers.seller_cancellation_rates(Marketplace.read(spark, data_dir, config))


def seller_growth_accounting(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return monthly counts and GMV for new, retained, returning and lapsed sellers."""
    return sellers.seller_growth_accounting(Marketplace.read(spark, data_dir, config))


def seller_gmv_concentration(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank sellers by two-month GMV and compute cumulative shares."""
    return sellers.seller_gmv_concentration(Marketplace.read(spark, data_dir, config))


def seller_rolling_gmv(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each seller's daily GMV with rolling 30-day and 60-day totals."""
    return sellers.seller_rolling_gmv(Marketplace.read(spark, data_dir, config))


def marketplace_monthly_totals(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate marketplace-wide orders, sellers, GMV and listings by month."""
    return orders.marketplace_monthly_totals(Marketplace.read(spark, data_dir, config))


def order_basket_profile(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return order counts and median order value by month and basket size."""
    return orders.order_basket_profile(Marketplace.read(spark, data_dir, config))


def replay_daily_order_count(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Recompute daily month-to-date totals, from the same month last year to the run date."""
    market = Marketplace.read(spark, data_dir, config)
    return orders.replay_daily_order_count(market, shift_month(config.month, -12))


def line_listing_asof(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each sale to the latest listing of its SKU as of the sale date."""
    return products.line_listing_asof(Marketplace.read(spark, data_dir, config))


def unsold_listing_ageing(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each shop's never-sold listings by age bucket."""
    return products.unsold_listing_ageing(Marketplace.read(spark, data_dir, config))


def approx_monthly_distincts(
    spark: SparkSession,
    data_dir: str,
    config: ReportConfig = DEFAULT_CONFIG,
    side_outputs: str | None = None,
) -> DataFrame:
    """Estimate distinct orders, sellers and SKUs from monthly sketches.

    The sketches are written to ``side_outputs``, which defaults to a scratch directory.
    """
    market = Marketplace.read(spark, data_dir, config)
    output_dir = side_outputs or create_scratch_folder(spark, "summaries")
    sketch_table = estimates.write_monthly_sketches(market, output_dir)
    return estimates.approx_monthly_distincts(sketch_table.read())


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate order value percentiles per month."""
    return estimates.approx_order_value_quantiles(
        Marketplace.read(spark, data_dir, config)
    )


def approx_heavy_sellers(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate which sellers account for at least 0.5% of a month's sales lines."""
    return estimates.approx_heavy_sellers(Marketplace.read(spark, data_dir, config))
