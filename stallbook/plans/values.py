"""Named queries for inspecting how the report parses and formats raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from stallbook.config import DEFAULT_CONFIG, ReportConfig
from stallbook.functions import amounts, dates, display
from stallbook.operators.keys import where_filled
from stallbook.plans.listings import shop_listing_summary
from stallbook.plans.marketplace import Marketplace
from stallbook.plans.sales import sales_per_seller
from stallbook.plans.scorecard import attach_listing_summary, with_first_month


def parse_amount(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each distinct raw GMV string with its order line count and parsed amount."""
    lines_by_gmv = Marketplace.read(spark, data_dir, config).order_lines.groupBy("gmv")
    line_counts = lines_by_gmv.agg(count("*").alias("line_count"))
    return line_counts.withColumn("amount", amounts.parse_amount("gmv"))


def year_month_parts(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each product's creation date with the parsed year and month."""
    products = Marketplace.read(spark, data_dir, config).products
    year, month = dates.year_month_parts("created_at")
    return products.select(
        "product_id", "created_at", year.alias("year"), month.alias("month")
    )


def reporting_month(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count sales by sale month and by the reporting month that was open on the sale date."""
    sales = where_filled(Marketplace.read(spark, data_dir, config).sales, "sale_day")
    open_month = dates.reporting_month("sale_day", config.cutoff_day).alias(
        "open_month"
    )
    return sales.groupBy("sale_month", open_month).agg(count("*").alias("line_count"))


def previous_month(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each month that has sales, with the previous month used for comparison."""
    months = _sale_months(Marketplace.read(spark, data_dir, config))
    return months.withColumn("previous_month", dates.previous_month("month_start"))


def month_label(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each month that has sales, with its period ID and display title."""
    months = _sale_months(Marketplace.read(spark, data_dir, config))
    period_id, period_title = dates.month_label("month_start")
    return months.withColumns({"period_id": period_id, "period_title": period_title})


def format_decimal_comma(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each seller's monthly GMV as both a numeric amount and a formatted string."""
    monthly = sales_per_seller(
        Marketplace.read(spark, data_dir, config).sales, "sale_month"
    )
    return monthly.drop("line_count").withColumn(
        "gmv_text", display.format_decimal_comma("gmv")
    )


def format_integer_text(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Format each managed shop's listing counts and first listing month and year for display."""
    market = Marketplace.read(spark, data_dir, config)
    summary = shop_listing_summary(market.listings, config.month)
    shops = with_first_month(attach_listing_summary(market.managed_shops, summary))
    int_columns = ["first_month", "first_year", "listings_m", "listings_prev_m"]
    return shops.select(
        "shop_id", *(display.format_integer_text(c).alias(c) for c in int_columns)
    )


def fill_missing_text(
    spark: SparkSession, data_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each shop's slug, pro type and name, with missing values filled for display."""
    shops = Marketplace.read(spark, data_dir, config).shops
    text_columns = ["slug", "pro_type", "display_name"]
    return shops.select(
        "shop_id", *(display.fill_missing_text(c).alias(c) for c in text_columns)
    )


def _sale_months(market: Marketplace) -> DataFrame:
    months = where_filled(market.sales, "sale_month").select("sale_month").distinct()
    return months.select(col("sale_month").cast("date").alias("month_start"))
