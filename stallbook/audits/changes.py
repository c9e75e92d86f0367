"""Detect changes between two full dumps that have no change-tracking metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, when

from stallbook.functions.amounts import sum_or_zero
from stallbook.operators.frames import sum_by_key
from stallbook.operators.keys import where_filled
from stallbook.plans.marketplace import Marketplace
from stallbook.plans.scorecard import unordered_scorecard

# Shuffle compression exploits repeated byte sequences. These columns share values or prefixes
# across consecutive order lines, so keeping them adjacent improves the compression ratio.
_LOW_CARDINALITY_COLUMNS = (
    "order_status",
    "line_status",
    "ordered_at",
    "order_number",
    "seller_id",
)


def order_dump_diff(prior: Marketplace, current: Marketplace) -> DataFrame:
    """Return distinct order lines whose row count differs between dumps, compared as raw strings.

    Order lines have no primary key, so an update appears as a delete and an insert.
    """
    columns = current.order_lines.columns
    other_columns = [
        column for column in columns if column not in _LOW_CARDINALITY_COLUMNS
    ]
    row_counts = sum_by_key(
        [*_LOW_CARDINALITY_COLUMNS, *other_columns],
        prior.order_lines.withColumn("prior_copies", lit(1)),
        current.order_lines.withColumn("current_copies", lit(1)),
    )
    changed = row_counts.filter(col("prior_copies") != col("current_copies"))
    return changed.select(*columns, "prior_copies", "current_copies")


def month_restatement(prior: Marketplace, current: Marketplace) -> DataFrame:
    """Measure how late-arriving lines and cancellations changed monthly order counts and GMV."""

    def select_sales(dump: Marketplace, prefix: str) -> DataFrame:
        return where_filled(dump.sales, "sale_month").select(
            col("sale_month").alias("report_month"),
            "order_number",
            lit(1).alias(f"{prefix}_lines"),
            col("gmv").alias(f"{prefix}_gmv"),
        )

    keys = ["report_month", "order_number"]
    orders = sum_by_key(
        keys, select_sales(prior, "prior"), select_sales(current, "current")
    )
    has_order_number = col("order_number").isNotNull()
    in_prior = has_order_number & (col("prior_lines") > 0)
    in_current = has_order_number & (col("current_lines") > 0)
    return orders.groupBy("report_month").agg(
        count_if(in_prior).alias("prior_orders"),
        count_if(in_current).alias("current_orders"),
        count_if(in_current & ~in_prior).alias("orders_added"),
        count_if(in_prior & ~in_current).alias("orders_dropped"),
        sum_or_zero("prior_gmv").alias("prior_gmv"),
        sum_or_zero("current_gmv").alias("current_gmv"),
    )


def scorecard_restatement(prior: Marketplace, current: Marketplace) -> DataFrame:
    """Return shops managed in both dumps whose listings or GMV for the reporting month differ.

    For a closed month, these are the published rows that are now stale.
    """
    metrics = ["listings_m", "gmv_m"]
    baseline = unordered_scorecard(prior).select("shop_id", *metrics)
    baseline = baseline.withColumnsRenamed(
        {metric: f"prior_{metric}" for metric in metrics}
    )
    return (
        unordered_scorecard(current)
        .join(baseline, "shop_id")
        .filter(struct(*metrics) != struct(*baseline.columns[1:]))
        .select(
            "shop_id",
            "manager",
            "prior_listings_m",
            "listings_m",
            "prior_gmv_m",
            "gmv_m",
        )
    )


def shop_portfolio_moves(prior: Marketplace, current: Marketplace) -> DataFrame:
    """Return shops that were added to the report (``gained``), reassigned (``moved``) or removed.

    A removed shop is ``deleted`` if it is missing from the current dump, otherwise ``released``.
    """
    prior_manager = col("prior_manager")
    current_manager = col("manager")
    changes = (
        prior.managed_shops.select("shop_id", current_manager.alias("prior_manager"))
        .join(current.managed_shops.select("shop_id", "manager"), "shop_id", "full")
        .filter(~prior_manager.eqNullSafe(current_manager))
    )
    current_shops = (
        current.shops.select("shop_id").distinct().withColumn("is_known", lit(True))
    )
    move_kind = (
        when(prior_manager.isNull(), "gained")
        .when(current_manager.isNotNull(), "moved")
        .when(col("is_known"), "released")
        .otherwise("deleted")
    )
    return changes.join(current_shops, "shop_id", "left").select(
        *changes.columns, move_kind.alias("move_kind")
    )
