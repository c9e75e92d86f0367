"""The two monthly KPIs: sales of recently listed products per manager, and the order count.

The recent-listing KPI counts a sale once for each managed shop of its seller and each recent
listing of its SKU, using null-safe matching on seller and SKU. A row-level join would fan out a
placeholder SKU's sales across all its listings. Instead, each side is pre-aggregated to a count per
join key and the counts are multiplied, which gives the same result from one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stallbook.functions.display import to_column_name, format_integer_text
from stallbook.operators.frames import create_literal_df, sum_by_key
from stallbook.operators.joins import join_lookup
from stallbook.operators.months import into_two_month_periods, filter_by_month
from stallbook.periods import month_range, shift_month
from stallbook.plans.marketplace import Marketplace
from stallbook.plans.sales import count_distinct_orders
from stallbook.plans.shops import count_shops_per_seller


def count_listings_per_sku(listings: DataFrame, *group_cols: str) -> DataFrame:
    """Count listings per SKU across all shops as ``listing_matches``, including null SKUs."""
    return listings.groupBy("sku", *group_cols).agg(count("*").alias("listing_matches"))


def count_lines_per_seller_sku(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Count sales per seller and SKU as ``lines``, including null keys."""
    return sales.groupBy("seller_id", "sku", *group_cols).agg(count("*").alias("lines"))


def join_line_manager(
    lines: DataFrame, managed_shops: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each line to every manager of its seller, adding that manager's ``shop_matches``."""
    return join_lookup(
        lines,
        count_shops_per_seller(managed_shops),
        ["seller_id"],
        how,
        match_nulls=True,
    )


def join_line_recent_listing(
    lines: DataFrame, listings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each line to its SKU's ``listing_matches``, whether listed before or after the sale."""
    return join_lookup(
        lines, count_listings_per_sku(listings), ["sku"], how, match_nulls=True
    )


def compute_weighted_matches(
    matched_lines: DataFrame, managed_shops: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute ``lines_sold`` per seller and manager: ``lines * listing_matches * shop_matches``."""
    seller_matches = matched_lines.groupBy("seller_id", *group_cols).agg(
        F.sum(col("lines") * col("listing_matches")).alias("matches")
    )
    lines_sold = (col("matches") * col("shop_matches")).alias("lines_sold")
    return join_line_manager(seller_matches, managed_shops).select(
        *group_cols, "manager", lines_sold
    )


def count_matches_by_manager(
    matched_lines: DataFrame, managed_shops: DataFrame, expected_keys: DataFrame
) -> DataFrame:
    """Sum the output of :func:`compute_weighted_matches` per key.

    ``expected_keys`` holds the result's keys, including ``manager``. Keys with no matches get 0.
    """
    group_cols = [key for key in expected_keys.columns if key != "manager"]
    return sum_by_key(
        expected_keys.columns,
        compute_weighted_matches(matched_lines, managed_shops, *group_cols),
        expected_keys,
    )


def recent_listing_sales(market: Marketplace) -> DataFrame:
    """Count each manager's sales in the last two months whose SKU was listed in those months."""
    line_counts = count_lines_per_seller_sku(market.recent_sales)
    matched_lines = join_line_recent_listing(line_counts, market.recent_listings)
    return count_matches_by_manager(
        matched_lines, market.managed_shops, market.reported_managers
    )


def monthly_order_count(market: Marketplace) -> DataFrame:
    """Count all marketplace orders in the reporting month, net of cancellations."""
    month = lit(market.config.month).alias("report_month")
    return count_distinct_orders(market.month_sales).select(month, "order_count")


def pivot_manager_kpi(history: DataFrame, managers: Sequence[str]) -> DataFrame:
    """Pivot to one row per ``report_month`` and one string column per manager, in the given order."""
    column_names = [to_column_name(manager) for manager in managers]
    if len({*column_names, "report_month"}) <= len(column_names):
        raise ValueError(
            f"these names do not give distinct column names: {list(managers)}"
        )
    pivoted_df = history.groupBy("report_month").agg(
        *(
            F.sum(when(col("manager") == manager, col("lines_sold"))).alias(column)
            for manager, column in zip(managers, column_names, strict=True)
        )
    )
    return pivoted_df.withColumns(
        {column: format_integer_text(column) for column in column_names}
    )


def recent_listing_sales_by_month(
    market: Marketplace, start_month: str, end_month: str
) -> DataFrame:
    """Compute :func:`recent_listing_sales` for a range of months, scanning each table once."""
    scan_bounds = (shift_month(start_month, -1), end_month)
    months = month_range(start_month, end_month)
    in_range = col("report_month").isin(*months)

    line_counts = count_lines_per_seller_sku(
        filter_by_month(market.sales, "ordered_at", *scan_bounds), "sale_month"
    )
    listing_counts = count_listings_per_sku(
        filter_by_month(market.listings, "created_at", *scan_bounds), "listed_month"
    )
    listing_counts = (
        into_two_month_periods(listing_counts, "listed_month")
        .filter(in_range)
        .drop("is_current")
    )
    join_keys = ["report_month", "sku"]
    matched_lines = join_lookup(
        into_two_month_periods(line_counts, "sale_month").filter(in_range),
        sum_by_key(join_keys, listing_counts),
        join_keys,
        "inner",
        match_nulls=True,
    )
    expected_keys = create_literal_df(
        market.spark,
        "report_month string, manager string",
        [(month, manager) for month in months for manager in market.config.managers],
    )
    return count_matches_by_manager(matched_lines, market.managed_shops, expected_keys)


def order_count_by_month(
    market: Marketplace, start_month: str, end_month: str
) -> DataFrame:
    """Compute :func:`monthly_order_count` for a range of months in a single scan."""
    sales = filter_by_month(market.sales, "ordered_at", start_month, end_month)
    order_counts = count_distinct_orders(sales, col("sale_month").alias("report_month"))
    expected_keys = create_literal_df(
        market.spark, "report_month string", zip(month_range(start_month, end_month))
    )
    return sum_by_key(["report_month"], order_counts, expected_keys)
