"""Filters and per-shop aggregations for listings, the products that went online."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from stallbook.functions.amounts import parse_amount
from stallbook.functions.dates import parse_date, month_to_index, parse_month
from stallbook.operators.keys import keep_first_per_key, where_filled
from stallbook.periods import shift_month


def is_listing(statuses: Sequence[str]) -> Column:
    """Return a predicate for products that went online. It is null if the status is null."""
    return col("status").isin(*statuses)


def filter_listed_products(products: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Keep products whose status is in ``statuses``."""
    return products.filter(is_listing(statuses))


def parse_product_columns(products: DataFrame) -> DataFrame:
    """Add ``list_price``, ``listed_month`` and ``listed_on``, each null if parsing fails."""
    return products.withColumns(
        {
            "list_price": parse_amount("price"),
            "listed_month": parse_month("created_at"),
            "listed_on": parse_date("created_at"),
        }
    )


def shop_listing_summary(listings: DataFrame, month: str) -> DataFrame:
    """Compute each shop's first and last listing dates and listing counts in one pass.

    Listings without a valid month are excluded. Dates are compared as strings over the full
    history, including after ``month``. Counts include only listings with a non-null SKU.
    """

    def count_listings_in(target_month: str) -> Column:
        return count(when(col("created_at").startswith(target_month), col("sku")))

    return (
        where_filled(listings, "shop_id", "listed_month")
        .groupBy("shop_id")
        .agg(
            F.min("created_at").alias("first_listed_at"),
            F.max("created_at").alias("last_listed_at"),
            count_listings_in(month).alias("listings_m"),
            count_listings_in(shift_month(month, -1)).alias("listings_prev_m"),
            count("sku").alias("listings_total"),
        )
    )


def listings_per_shop_month(listings: DataFrame) -> DataFrame:
    """Count ``listings`` with a non-null SKU per ``shop_id`` (including null) and ``listed_month``."""
    return (
        where_filled(listings, "listed_month")
        .groupBy("shop_id", "listed_month")
        .agg(count("sku").alias("listings"))
    )


def shop_listings_monthly(listings: DataFrame) -> DataFrame:
    """Count new listings per shop and month, with the prior calendar month and a running total."""
    shop_window = Window.partitionBy("shop_id").orderBy(month_to_index("listed_month"))
    prev_month_count = F.sum("listings").over(shop_window.rangeBetween(-1, -1))
    return listings_per_shop_month(where_filled(listings, "shop_id")).select(
        "shop_id",
        col("listed_month").alias("report_month"),
        col("listings").alias("listings_m"),
        zeroifnull(prev_month_count).alias("listings_prev_m"),
        F.sum("listings").over(shop_window).alias("listings_to_date"),
    )


def keep_first_listing(listings: DataFrame) -> DataFrame:
    """Return each shop's earliest listing, preferring listings with a valid date."""
    columns = ["shop_id", "product_id", "created_at", "sku", "status", "price"]
    candidates = listings.select(
        *columns, col("listed_month").isNull().alias("undated")
    )
    order_by = ["undated", "created_at", "product_id"]
    return keep_first_per_key(candidates, ["shop_id"], order_by).select(*columns)
