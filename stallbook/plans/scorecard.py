"""Build the monthly scorecard for managed shops, in typed and display formats.

Listings and sales are each scanned once and aggregated to one row per shop or seller before being
joined to the shops, so high-volume shops and sellers do not skew the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from stallbook.functions.amounts import MONEY
from stallbook.functions.dates import year_month_parts
from stallbook.functions.display import (
    fill_missing_text,
    format_decimal_comma,
    format_integer_text,
)
from stallbook.operators.joins import join_lookup
from stallbook.operators.keys import where_filled
from stallbook.operators.months import filter_by_month
from stallbook.operators.ranking import with_row_number
from stallbook.periods import month_range, shift_month
from stallbook.plans.listings import shop_listing_summary
from stallbook.plans.marketplace import Marketplace
from stallbook.plans.sales import sales_per_seller, seller_gmv

# Report columns, in the order that consumers expect.
REPORT_COLUMNS = (
    "shop_id",
    "slug",
    "shop_type",
    "pro_type",
    "commission_rate",
    "display_name",
    "seller_id",
    "am_id",
    "manager",
    "first_listed_at",
    "first_month",
    "first_year",
    "listings_m",
    "listings_prev_m",
    "gmv_m",
    "products_sold_2m",
    "gmv_2m",
)

_COLUMNS_BY_FORMATTER = {
    fill_missing_text: ("slug", "pro_type", "display_name", "first_listed_at"),
    format_integer_text: ("first_month", "first_year", "listings_m", "listings_prev_m"),
    format_decimal_comma: ("gmv_m", "gmv_2m"),
}


def attach_listing_summary(shops: DataFrame, summary: DataFrame) -> DataFrame:
    """Add listing metrics to each shop. Shops without listings get zero counts and null dates."""
    count_columns = ["listings_m", "listings_prev_m", "listings_total"]
    return shops.join(summary, "shop_id", "left").fillna(0, count_columns)


def attach_seller_gmv(shops: DataFrame, gmv: DataFrame) -> DataFrame:
    """Join GMV by seller. Order lines have no shop ID, so each shop gets its seller's total."""
    return join_lookup(shops, gmv, ["seller_id"])


def with_first_month(shops: DataFrame) -> DataFrame:
    """Add the month and year of ``first_listed_at`` as numeric columns."""
    year, month = year_month_parts("first_listed_at")
    return shops.withColumns({"first_month": month, "first_year": year})


def project_report_layout(shops: DataFrame) -> DataFrame:
    """Select the report columns in order, leaving ``products_sold_2m`` blank for manual entry."""
    return (
        with_first_month(shops)
        .withColumn("products_sold_2m", lit(""))
        .select(*REPORT_COLUMNS)
    )


def sort_by_first_listing(shops: DataFrame) -> DataFrame:
    """Sort shops by first listing date, oldest first, with shops that have no listings last."""
    return shops.orderBy(*_report_sort_order())


def unordered_scorecard(market: Marketplace) -> DataFrame:
    """Build the scorecard without the cost of a sort."""
    month = market.config.month
    listing_summary = shop_listing_summary(market.listings, month)
    gmv = seller_gmv(market.sales, month)
    shops = attach_seller_gmv(
        attach_listing_summary(market.managed_shops, listing_summary), gmv
    )
    return project_report_layout(shops)


def shop_scorecard(market: Marketplace) -> DataFrame:
    """Return each managed shop's first listing date, new listings and one- and two-month GMV."""
    return sort_by_first_listing(unordered_scorecard(market))


def shop_report(market: Marketplace) -> DataFrame:
    """Format the scorecard for display, sorted and numbered by ``row_no``. Evaluates eagerly."""
    numbered = with_row_number(
        unordered_scorecard(market), _report_sort_order(), "row_no"
    )
    return numbered.withColumns(
        {
            column: formatter(column)
            for formatter, columns in _COLUMNS_BY_FORMATTER.items()
            for column in columns
        }
    )


def scorecards_by_month(
    market: Marketplace, start_month: str, end_month: str
) -> DataFrame:
    """Compute scorecard metrics for a range of reporting months, scanning each table once.

    Monthly metrics are collected into one map per shop or seller, bounded in size by the month
    range, and are expanded into rows only after the joins.
    """
    bounds = shift_month(start_month, -1), end_month
    month_in_range = when(col("listed_month").between(*bounds), col("listed_month"))
    shop_listings = (
        where_filled(market.listings, "shop_id", "listed_month")
        .groupBy("shop_id", month_in_range.alias("month"))
        .agg(
            F.min("created_at").alias("first_listed_at"), count("sku").alias("listings")
        )
        .groupBy("shop_id")
        .agg(
            F.min("first_listed_at").alias("first_listed_at"),
            _collect_month_map("month", "listings"),
        )
    )
    seller_sales = (
        sales_per_seller(
            filter_by_month(market.sales, "ordered_at", *bounds), "sale_month"
        )
        .groupBy("seller_id")
        .agg(_collect_month_map("sale_month", "gmv"))
    )
    months = month_range(start_month, end_month)
    periods = arrays_zip(lit(months), lit([shift_month(month, -1) for month in months]))
    current = col("report_month")
    previous = col("month_before")
    listings, gmv = col("listings"), col("gmv")
    return (
        attach_seller_gmv(
            market.managed_shops.join(shop_listings, "shop_id", "left"), seller_sales
        )
        .select("*", inline(periods).alias("report_month", "month_before"))
        .select(
            "report_month",
            "shop_id",
            "manager",
            "first_listed_at",
            zeroifnull(listings[current]).alias("listings_m"),
            zeroifnull(listings[previous]).alias("listings_prev_m"),
            gmv[current].alias("gmv_m"),
            coalesce(gmv[current] + gmv[previous], gmv[current], gmv[previous])
            .cast(MONEY)
            .alias("gmv_2m"),
        )
    )


def _collect_month_map(month_column: str, metric_column: str) -> Column:
    entry = when(col(month_column).isNotNull(), struct(month_column, metric_column))
    return map_from_entries(collect_list(entry)).alias(metric_column)


def _report_sort_order() -> list[Column]:
    return [asc_nulls_last("first_listed_at"), asc_nulls_last("shop_id")]
