"""Named queries that expose intermediate report results, for tracing metrics to source rows.

Each query runs the report's own plan up to a given step, over the full dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from stallbook.config import DEFAULT_CONFIG, ReportConfig
from stallbook.operators import keys
from stallbook.operators.joins import join_lookup
from stallbook.operators.months import filter_by_month
from stallbook.plans import kpis, sales, scorecard, shops
from stallbook.plans.listings import shop_listing_summary
from stallbook.plans.marketplace import Marketplace


def join_shop_manager(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each shop row to all matching account manager names in the lookup."""
    market = Marketplace.read(spark, data_dir, config)
    return shops.join_shop_manager(market.shops, market.managers)


def filter_managed_shops(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the shops covered by the report, with their managers."""
    return Marketplace.read(spark, data_dir, config).managed_shops


def filter_listed_products(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return products that qualify as listings, with their parsed price, month and day."""
    return Marketplace.read(spark, data_dir, config).listings


def filter_net_order_lines(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return order lines that qualify as sales, with their parsed amount, month and day."""
    return Marketplace.read(spark, data_dir, config).sales


def slice_month(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return sales for the reporting month."""
    return Marketplace.read(spark, data_dir, config).month_sales


def union_order_months(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return sales for the reporting month and the previous month."""
    return Marketplace.read(spark, data_dir, config).recent_sales


def union_listing_months(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return listings for the reporting month and the previous month."""
    return Marketplace.read(spark, data_dir, config).recent_listings


def join_shop_listings(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Left join managed shops to listings. A shop without listings gets one null-padded row."""
    market = Marketplace.read(spark, data_dir, config)
    managed_shops = market.managed_shops.select("shop_id", "manager")
    listings = market.listings.select("shop_id", "product_id", "sku", "created_at")
    # Use inner + anti joins: Spark cannot split a skewed key on an outer join's nullable side.
    matched = join_lookup(listings, managed_shops, ["shop_id"], "inner")
    unmatched = managed_shops.join(
        listings.select("shop_id").distinct(), "shop_id", "anti"
    )
    return unmatched.unionByName(matched, allowMissingColumns=True)


def first_listing_per_shop(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each shop's first listing date, with its month and year."""
    summary = shop_listing_summary(
        Marketplace.read(spark, data_dir, config).listings, config.month
    )
    return scorecard.with_first_month(summary.select("shop_id", "first_listed_at"))


def listing_count_month(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count listings with a SKU for each shop that listed in the reporting month."""
    return _listing_count(Marketplace.read(spark, data_dir, config), config.month)


def listing_count_prev_month(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count listings with a SKU for each shop that listed in the previous month."""
    return _listing_count(
        Marketplace.read(spark, data_dir, config), config.previous_month
    )


def attach_listing_counts(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each managed shop with its listing counts for the reporting and previous months."""
    market = Marketplace.read(spark, data_dir, config)
    summary = shop_listing_summary(market.recent_listings, config.month)
    shops_with_counts = scorecard.attach_listing_summary(market.managed_shops, summary)
    return shops_with_counts.select(
        "shop_id", "manager", "listings_m", "listings_prev_m"
    )


def gmv_month(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return GMV for each seller with a sale in the reporting month."""
    market = Marketplace.read(spark, data_dir, config)
    return sales.seller_gmv(market.month_sales, config.month).select(
        "seller_id", "gmv_m"
    )


def gmv_two_months(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return two-month GMV for each seller with a sale in the reporting or previous month."""
    market = Marketplace.read(spark, data_dir, config)
    return sales.seller_gmv(market.sales, config.month).select("seller_id", "gmv_2m")


def attach_seller_gmv(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each managed shop with its seller's one- and two-month GMV."""
    market = Marketplace.read(spark, data_dir, config)
    gmv = sales.seller_gmv(market.sales, config.month)
    shops_with_gmv = scorecard.attach_seller_gmv(market.managed_shops, gmv)
    return shops_with_gmv.select("shop_id", "seller_id", "gmv_m", "gmv_2m")


def join_line_manager(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Left join recent sales to each of the seller's managers, with the matching shop count."""
    market = Marketplace.read(spark, data_dir, config)
    lines = market.recent_sales.select("order_number", "ordered_at", "sku", "seller_id")
    return kpis.join_line_manager(lines, market.managed_shops, "left")


def join_line_recent_listing(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Left join recent sales to the count of recent listings for their SKU."""
    market = Marketplace.read(spark, data_dir, config)
    lines = market.recent_sales.select("order_number", "ordered_at", "sku", "seller_id")
    return kpis.join_line_recent_listing(lines, market.recent_listings, "left")


def count_matches_by_manager(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the recent-listing KPI by manager and sale month."""
    market = Marketplace.read(spark, data_dir, config)
    line_counts = kpis.count_lines_per_seller_sku(market.recent_sales, "sale_month")
    matched = kpis.join_line_recent_listing(line_counts, market.recent_listings)
    months = explode(lit(list(config.period)))
    expected_groups = market.reported_managers.withColumn("sale_month", months)
    return kpis.count_matches_by_manager(matched, market.managed_shops, expected_groups)


def count_distinct_orders(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the exact distinct order count for each month with sales."""
    dated_sales = keys.where_filled(
        Marketplace.read(spark, data_dir, config).sales, "sale_month"
    )
    return sales.count_distinct_orders(dated_sales, "sale_month")


def keep_first_per_key(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each seller's earliest dated sale, taking all values from the same row."""
    market = Marketplace.read(spark, data_dir, config)
    dated_sales = keys.where_filled(market.sales, "seller_id", "sale_month")
    order_by = ["ordered_at", "order_number", "sku", "gmv"]
    return keys.keep_first_per_key(
        dated_sales.select("seller_id", *order_by), ["seller_id"], order_by
    )


def project_report_layout(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the unsorted scorecard with its 17 typed columns."""
    return scorecard.unordered_scorecard(Marketplace.read(spark, data_dir, config))


def sort_by_first_listing(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return managed shops in report order, with the first listing date used as the sort key."""
    market = Marketplace.read(spark, data_dir, config)
    summary = shop_listing_summary(market.listings, config.month)
    shops_with_dates = scorecard.attach_listing_summary(market.managed_shops, summary)
    return scorecard.sort_by_first_listing(
        shops_with_dates.select("shop_id", "first_listed_at")
    )


def _listing_count(market: Marketplace, month: str) -> DataFrame:
    summary = shop_listing_summary(
        filter_by_month(market.listings, "created_at", month), month
    )
    return summary.select("shop_id", col("listings_m").alias("listings"))
