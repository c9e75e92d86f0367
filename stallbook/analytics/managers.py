"""Monthly metrics per account manager."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    desc,
    grouping,
    lit,
    when,
)

from stallbook.functions.amounts import zero_if_null, sum_or_zero
from stallbook.operators.frames import create_literal_df, union_by_name, sum_by_key
from stallbook.operators.joins import join_lookup
from stallbook.operators.keys import where_filled
from stallbook.operators.ranking import with_running_totals
from stallbook.plans.listings import listings_per_shop_month
from stallbook.plans.marketplace import Marketplace
from stallbook.plans.sales import count_distinct_orders, seller_gmv
from stallbook.plans.scorecard import attach_seller_gmv
from stallbook.plans.shops import count_shops_per_seller

ROLLUP_LEVELS = ("manager", "shop_type", "pro_type")


def manager_portfolio(market: Marketplace) -> DataFrame:
    """Aggregate shops, listings and sales per manager, counting multi-shop sellers once."""
    month = market.config.month
    is_report_month = col("listed_month") == month
    listing_stats = (
        listings_per_shop_month(market.listings)
        .groupBy("shop_id")
        .agg(
            (bool_or(is_report_month) & bool_and(col("listed_month") >= month)).alias(
                "is_new"
            ),
            F.sum(when(is_report_month, col("listings"))).alias("listings_m"),
        )
    )
    shop_metrics = market.managed_shops.join(listing_stats, "shop_id", "left").select(
        "manager",
        lit(1).alias("shop_count"),
        col("is_new").cast("int").alias("new_shops"),
        "listings_m",
    )

    sellers = where_filled(count_shops_per_seller(market.managed_shops), "seller_id")
    seller_metrics = attach_seller_gmv(sellers, seller_gmv(market.sales, month)).select(
        "manager", lit(1).alias("seller_count"), "gmv_m", "gmv_prev_m"
    )
    managed_sales = join_lookup(market.month_sales, sellers, ["seller_id"], "inner")
    order_metrics = count_distinct_orders(managed_sales, "manager")

    totals = sum_by_key(
        ["manager"],
        shop_metrics,
        seller_metrics,
        order_metrics,
        market.reported_managers,
    )
    count_columns = [
        "shop_count",
        "new_shops",
        "listings_m",
        "seller_count",
        "order_count",
    ]
    amount_columns = [
        zero_if_null(column).alias(column) for column in ("gmv_m", "gmv_prev_m")
    ]
    return totals.select("manager", *count_columns, *amount_columns)


def top_shops_per_manager(market: Marketplace, top_n: int = 20) -> DataFrame:
    """Return each manager's top shops by monthly GMV, with their rank in the previous month.

    All shops are ranked because the previous month's rank may fall outside ``top_n``.
    """
    shop_gmv = attach_seller_gmv(
        market.managed_shops, seller_gmv(market.sales, market.config.month)
    )
    by_period = shop_gmv.unpivot(
        ["manager", "shop_id"], ["gmv_m", "gmv_prev_m"], "period", "gmv"
    )
    ranked = with_running_totals(
        where_filled(by_period, "gmv"),
        ["period", "manager"],
        [desc("gmv"), "shop_id"],
        {"place": lit(1)},
    )
    is_current = col("period") == "gmv_m"
    rank, gmv = col("place"), col("gmv")
    return (
        ranked.groupBy("manager", "shop_id")
        .agg(
            F.max(when(is_current, rank)).alias("place_m"),
            F.max(when(is_current, gmv)).alias("gmv_m"),
            F.max(when(~is_current, rank)).alias("place_prev_m"),
            F.max(when(~is_current, gmv)).alias("gmv_prev_m"),
        )
        .filter(col("place_m") <= top_n)
        .select("manager", "place_m", "shop_id", "gmv_m", "place_prev_m", "gmv_prev_m")
    )


def gmv_rollup_by_shop_type(market: Marketplace) -> DataFrame:
    """Roll up managed shop counts and seller GMV by manager, shop type and pro type.

    A seller is counted once in each group where they have a shop, so subtotals are not additive.
    ``group_depth`` is the number of these three columns that a row is grouped by.
    """
    gmv = seller_gmv(market.month_sales, market.config.month)
    depth = lit(len(ROLLUP_LEVELS)) - sum(grouping(level) for level in ROLLUP_LEVELS)
    grouping_sets = [
        ["seller_id", *ROLLUP_LEVELS[:size]] for size in range(len(ROLLUP_LEVELS) + 1)
    ]
    per_seller = (
        attach_seller_gmv(market.managed_shops, gmv)
        .groupingSets(grouping_sets, "seller_id", *ROLLUP_LEVELS)
        .agg(
            depth.alias("group_depth"),
            count("*").alias("shops"),
            F.max("gmv_m").alias("gmv"),
        )
    )
    grand_total = create_literal_df(
        market.spark, "group_depth int, shops bigint", [(0, 0)]
    )
    return (
        union_by_name(per_seller, grand_total)
        .groupBy("group_depth", *ROLLUP_LEVELS)
        .agg(
            F.sum("shops").alias("shop_count"),
            count("seller_id").alias("seller_count"),
            sum_or_zero("gmv").alias("gmv_m"),
        )
    )
