"""Audits of referential integrity and the effect of join fan-out on the recent-listing KPI."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from stallbook.operators.frames import union_by_name, sum_by_key
from stallbook.operators.joins import join_lookup
from stallbook.operators.keys import where_filled
from stallbook.plans.kpis import (
    join_line_manager,
    join_line_recent_listing,
    count_lines_per_seller_sku,
    count_listings_per_sku,
)
from stallbook.plans.marketplace import Marketplace

# The foreign keys used by the report, as (child table, join key, parent table).
FOREIGN_KEYS = (
    ("order_lines", "sku", "products"),
    ("order_lines", "seller_id", "shops"),
    ("products", "shop_id", "shops"),
    ("shops", "am_id", "managers"),
)


def orphan_key_audit(market: Marketplace) -> DataFrame:
    """Count rows with a null key, no match, one match or multiple matches, per foreign key."""
    return union_by_name(*(_audit_foreign_key(market, *fk) for fk in FOREIGN_KEYS))


def _audit_foreign_key(
    market: Marketplace, child_table: str, key: str, parent_table: str
) -> DataFrame:
    key_counts = sum_by_key(
        [key],
        market.open_table(child_table).select(key, lit(1).alias("rows")),
        market.open_table(parent_table).select(key, lit(1).alias("matches")),
    )
    match_count = when(col(key).isNotNull(), col("matches"))

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("rows"))))

    return key_counts.agg(
        lit(f"{child_table}.{key}").alias("link_name"),
        count_rows_where(lit(True)).alias("total_rows"),
        count_rows_where(match_count.isNull()).alias("null_rows"),
        count_rows_where(match_count == 0).alias("orphan_rows"),
        count_rows_where(match_count == 1).alias("single_rows"),
        count_rows_where(match_count > 1).alias("ambiguous_rows"),
        count_if(match_count == 0).alias("orphan_keys"),
    )


def shared_sku_audit(market: Marketplace) -> DataFrame:
    """Return SKUs shared by multiple listed products, with the number of affected sales."""
    # Pre-filter with a plain count to exclude most SKUs before the expensive distinct counts.
    duplicate_skus = count_listings_per_sku(market.listings).filter(
        col("listing_matches") > 1
    )
    listed_at = when(col("listed_month").isNotNull(), col("created_at"))
    shared_skus = (
        join_lookup(market.listings, duplicate_skus, ["sku"], "semi")
        .groupBy("sku")
        .agg(
            count_distinct("product_id").alias("product_count"),
            count_distinct("shop_id").alias("shop_count"),
            F.min(listed_at).alias("first_listed_at"),
            F.max(listed_at).alias("last_listed_at"),
        )
        .filter(col("product_count") > 1)
    )
    sku_sales = (
        where_filled(market.sales, "sku")
        .groupBy("sku")
        .agg(count("*").alias("net_lines"))
    )
    return shared_skus.join(sku_sales, "sku", "left").fillna(0, ["net_lines"])


def recent_listing_lines(market: Marketplace) -> DataFrame:
    """Return the order lines counted in the recent-listing KPI.

    Each line contributes ``shop_matches * listing_matches`` to the KPI.
    """
    matched_lines = join_line_recent_listing(
        market.recent_sales, market.recent_listings
    )
    line_columns = ["order_number", "ordered_at", "sku", "seller_id"]
    return join_line_manager(matched_lines, market.managed_shops).select(
        "manager", *line_columns, "shop_matches", "listing_matches"
    )


def double_count_audit(market: Marketplace) -> DataFrame:
    """Break down each manager's recent-listing KPI into sales counted once and overcounting.

    Overcounting has three sources: null join keys that match each other, sellers with multiple
    managed shops, and SKUs with multiple listings.
    """
    line_counts = count_lines_per_seller_sku(market.recent_sales)
    matched_counts = join_line_recent_listing(line_counts, market.recent_listings)
    lines = col("lines")
    shops = col("shop_matches")
    listings = col("listing_matches")
    has_keys = col("sku").isNotNull() & col("seller_id").isNotNull()
    breakdown = join_line_manager(matched_counts, market.managed_shops).select(
        "manager",
        (lines * shops * listings).alias("lines_sold"),
        when(has_keys, lines).alias("plain_lines"),
        when(~has_keys, lines * shops * listings).alias("from_null_keys"),
        when(has_keys, lines * (shops - 1)).alias("from_extra_shops"),
        when(has_keys, lines * shops * (listings - 1)).alias("from_extra_listings"),
    )
    return sum_by_key(["manager"], breakdown, market.reported_managers)
