"""Ranking, growth, churn and cancellation metrics for managed and unmanaged sellers.

Sales are aggregated to one row per seller and day or month before any window is applied, so a
seller's window partition is bounded by the date range regardless of sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lead,
    lit,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from stallbook.config import PAID
from stallbook.functions.amounts import MONEY, zero_if_null, safe_divide, sum_or_zero
from stallbook.functions.dates import month_to_index, index_to_month
from stallbook.functions.logic import false_if_null
from stallbook.operators.frames import union_by_name
from stallbook.operators.joins import join_lookup
from stallbook.operators.keys import where_filled
from stallbook.operators.ranking import with_running_totals
from stallbook.plans.marketplace import Marketplace
from stallbook.plans.sales import (
    is_net_line,
    sales_per_seller,
    seller_gmv,
    parse_order_line_columns,
)
from stallbook.storage.scratch import checkpoint


def top_unmanaged_sellers(market: Marketplace, top_n: int = 100) -> DataFrame:
    """Return the top sellers by two-month GMV that have no shop assigned to a reported manager."""
    sellers = where_filled(seller_gmv(market.sales, market.config.month), "gmv_2m")
    managed_sellers = market.assignments.select("seller_id").distinct()
    shop_counts = market.shops.groupBy("seller_id").agg(
        count_distinct("shop_id").alias("shop_count")
    )
    sort_order = [desc("gmv_2m"), asc("seller_id")]
    top_sellers = (
        sellers.join(managed_sellers, "seller_id", "anti")
        .join(shop_counts, "seller_id", "left")
        .orderBy(*sort_order)
        .limit(top_n)
    )
    # The unpartitioned window is safe because it runs after the limit.
    return top_sellers.select(
        "seller_id",
        row_number().over(Window.orderBy(*sort_order)).alias("place"),
        "gmv_2m",
        "lines_2m",
        zeroifnull("shop_count").alias("shop_count"),
    )


def seller_cancellation_rates(market: Marketplace) -> DataFrame:
    """Return each seller's monthly cancellation rate on paid lines, with the marketplace rate."""
    paid_lines = parse_order_line_columns(
        market.order_lines.filter(col("order_status") == PAID)
    )
    paid_lines = where_filled(paid_lines, "sale_month")
    is_lost = ~false_if_null(is_net_line(market.config.net_line_statuses))
    totals = checkpoint(
        paid_lines.groupBy("seller_id", "sale_month").agg(
            count("*").alias("paid_lines"),
            count_if(is_lost).alias("lost_lines"),
            sum_or_zero(when(is_lost, col("gmv"))).alias("lost_gmv"),
        )
    )
    seller_rates = where_filled(totals, "seller_id")
    seller_rates = seller_rates.withColumn(
        "lost_rate", safe_divide("lost_lines", "paid_lines")
    )
    market_rate = safe_divide(F.sum("lost_lines"), F.sum("paid_lines")).alias(
        "market_rate"
    )
    monthly_rates = totals.groupBy("sale_month").agg(market_rate)
    # Always safe to broadcast: four-digit years allow at most 108,000 months.
    return join_lookup(seller_rates, broadcast(monthly_rates), ["sale_month"])


def seller_growth_accounting(market: Marketplace) -> DataFrame:
    """Split monthly sellers and GMV into ``new``, ``retained``, ``returning`` and ``lapsed``."""
    month, gmv = col("month"), col("gmv")
    seller_window = Window.partitionBy("seller_id").orderBy("month")
    months_since_last_sale = month - lag(month).over(seller_window)
    active = (
        sales_per_seller(market.sales, "sale_month")
        .withColumn("month", month_to_index("sale_month"))
        .select(
            month,
            when(months_since_last_sale == 1, "retained")
            .when(months_since_last_sale > 1, "returning")
            .otherwise("new")
            .alias("seller_state"),
            gmv,
            when(months_since_last_sale == 1, lag(gmv).over(seller_window)).alias(
                "gmv_before"
            ),
            lead(month).over(seller_window).eqNullSafe(month + 1).alias("stays"),
        )
        .groupBy("month", "seller_state", "stays")
        .agg(
            count("*").alias("sellers"),
            F.sum(gmv).alias("gmv"),
            F.sum("gmv_before").alias("gmv_before"),
        )
        .transform(checkpoint)
    )
    latest_month = active.agg(F.max(month)).scalar()
    lapsed = active.filter(~col("stays") & (month < latest_month)).select(
        (month + 1).alias("month"),
        lit("lapsed").alias("seller_state"),
        "sellers",
        gmv.alias("gmv_before"),
    )
    return (
        union_by_name(active, lapsed)
        .groupBy(index_to_month(month).alias("report_month"), "seller_state")
        .agg(
            F.sum("sellers").alias("seller_count"),
            sum_or_zero(gmv).alias("gmv_m"),
            sum_or_zero("gmv_before").alias("gmv_prev_m"),
        )
    )


def seller_gmv_concentration(market: Marketplace) -> DataFrame:
    """Rank sellers with positive two-month GMV and compute individual and cumulative shares."""
    month = market.config.month
    gmv = col("gmv_2m")
    sellers = seller_gmv(market.sales, month).filter(gmv > 0)
    ranked = with_running_totals(
        sellers.select(lit(month).alias("report_month"), "seller_id", gmv),
        ["report_month"],
        [gmv.desc(), "seller_id"],
        {"place": lit(1), "running_gmv": gmv},
    )
    return ranked.select(
        "seller_id",
        "place",
        gmv,
        col("running_gmv").cast(MONEY).alias("cumulative_gmv"),
        safe_divide(gmv, "running_gmv_overall").alias("gmv_share"),
        safe_divide("running_gmv", "running_gmv_overall").alias("cumulative_share"),
    )


def seller_rolling_gmv(market: Marketplace) -> DataFrame:
    """Return each seller's daily sales with rolling GMV totals, which are comparable mid-month."""
    seller_window = Window.partitionBy("seller_id").orderBy(unix_date("sale_day"))

    def compute_rolling_gmv(days: int) -> Column:
        rolling_window = seller_window.rangeBetween(1 - days, Window.currentRow)
        return zero_if_null(F.sum("gmv").over(rolling_window)).alias(f"gmv_{days}d")

    return sales_per_seller(market.sales, "sale_day").select(
        "seller_id",
        "sale_day",
        "line_count",
        zero_if_null("gmv").alias("gmv_day"),
        compute_rolling_gmv(30),
        compute_rolling_gmv(60),
    )
