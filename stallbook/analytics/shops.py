"""Shop analytics: activation, sell-through, commission, retention, dormancy and linked accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    lit,
    when,
    zeroifnull,
)

from stallbook.functions.amounts import apply_rate, zero_if_null, safe_divide, total
from stallbook.functions.dates import month_to_index, index_to_month
from stallbook.functions.logic import false_if_null
from stallbook.operators.components import connected_components
from stallbook.operators.frames import union_by_name
from stallbook.operators.joins import join_asof, join_lookup
from stallbook.operators.keys import where_filled
from stallbook.plans.listings import listings_per_shop_month
from stallbook.plans.marketplace import Marketplace
from stallbook.storage.scratch import checkpoint


def recent_listing_sell_through(market: Marketplace) -> DataFrame:
    """Return the share of each managed shop's SKUs listed in the last two months that also sold.

    Only sales in the same two months count.
    """
    listed_skus = (
        where_filled(market.recent_listings, "sku").select("shop_id", "sku").distinct()
    )
    sold_skus = (
        market.recent_sales.select("sku").distinct().withColumn("sold", lit(True))
    )
    sku_counts = (
        join_lookup(listed_skus, sold_skus, ["sku"])
        .groupBy("shop_id")
        .agg(count("*").alias("listed_skus"), count("sold").alias("sold_skus"))
    )
    return (
        _join_to_managed_shops(market, sku_counts)
        .drop("seller_id")
        .fillna(0, ["listed_skus", "sold_skus"])
        .withColumn("sell_through", safe_divide("sold_skus", "listed_skus"))
    )


def dormant_managed_shops(market: Marketplace) -> DataFrame:
    """Return managed shops with no new listings or sales in the last two months, for outreach.

    Includes each shop's last activity and GMV before that period. Later activity is ignored.
    """
    start, end = market.config.period

    def get_last_active_month(column: str) -> Column:
        return index_to_month(F.max(when(col(column) < start, month_to_index(column))))

    listing_activity = market.listings.groupBy("shop_id").agg(
        bool_or(col("listed_month").between(start, end)).alias("has_listed"),
        get_last_active_month("listed_month").alias("last_listing_month"),
    )
    sales_activity = market.sales.groupBy("seller_id").agg(
        bool_or(col("sale_month").between(start, end)).alias("has_sold"),
        get_last_active_month("sale_month").alias("last_sale_month"),
        total(when(col("sale_month") < start, col("gmv"))).alias("past_gmv"),
    )
    return (
        join_lookup(
            _join_to_managed_shops(market, listing_activity),
            sales_activity,
            ["seller_id"],
        )
        .filter(~false_if_null(col("has_listed") | col("has_sold")))
        .drop("seller_id", "has_listed", "has_sold")
        .withColumn("past_gmv", zero_if_null("past_gmv"))
    )


def days_to_first_sale(market: Marketplace) -> DataFrame:
    """Return the days from each managed shop's first listing to its seller's next sale."""
    first_listings = market.listings.groupBy("shop_id").agg(
        F.min("listed_on").alias("day")
    )
    sale_days = market.sales.select(
        "seller_id", col("sale_day").alias("day")
    ).distinct()
    sale_days = sale_days.withColumn("first_sold_on", col("day"))
    shops = _join_to_managed_shops(market, first_listings)
    return join_asof(shops, sale_days, "seller_id", "day", forward=True).select(
        "shop_id",
        "manager",
        col("day").alias("first_listed_on"),
        "first_sold_on",
        datediff("first_sold_on", "day").alias("days_waited"),
    )


def shop_commission(market: Marketplace) -> DataFrame:
    """Return each managed shop's attributed sales and commission for the reporting month.

    A sale is attributed to a shop if the seller matches and the shop has ever listed the SKU.
    """
    sku_sales = market.month_sales.groupBy("seller_id", "sku").agg(
        count("*").alias("lines"), total("gmv").alias("gmv")
    )
    listed_skus = market.listings.select("shop_id", "sku").distinct()
    owners = market.managed_shops.select("shop_id", "seller_id")
    attributed_sales = (
        join_lookup(listed_skus, owners, ["shop_id"], "inner")
        .transform(join_lookup, sku_sales, ["seller_id", "sku"], "inner")
        .groupBy("shop_id")
        .agg(F.sum("lines").alias("own_lines"), total("gmv").alias("own_gmv"))
    )
    return (
        market.managed_shops.join(attributed_sales, "shop_id", "left")
        .withColumns(
            {"own_lines": zeroifnull("own_lines"), "own_gmv": zero_if_null("own_gmv")}
        )
        .withColumn("commission", apply_rate("own_gmv", "commission_rate"))
        .select("shop_id", "manager", "own_lines", "own_gmv", "commission")
    )


def shop_cohort_activity(market: Marketplace) -> DataFrame:
    """Group shops into cohorts by first listing month and compute monthly listing retention."""
    cohort_month = F.min("listed_month").over(Window.partitionBy("shop_id"))
    months_elapsed = month_to_index("listed_month") - month_to_index("cohort_month")
    # Every shop is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_shops").over(Window.partitionBy("cohort_month"))
    return (
        listings_per_shop_month(where_filled(market.listings, "shop_id"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_elapsed.alias("months_since"))
        .agg(count("*").alias("active_shops"), F.sum("listings").alias("listings"))
        .withColumn("cohort_shops", cohort_size)
        .select(
            "cohort_month", "months_since", "cohort_shops", "active_shops", "listings"
        )
        .withColumn("retention", safe_divide("active_shops", "cohort_shops"))
    )


def linked_shop_groups(market: Marketplace) -> DataFrame:
    """Group shops into connected components linked by shared owner or uploader accounts.

    Staff accounts are excluded. Each account's shops are connected to a single anchor shop rather
    than pairwise, so the edge count is linear in the number of shops per account.
    """
    shops = market.shops.select("shop_id").distinct()
    shop_accounts = checkpoint(_get_shop_accounts(market, shops))
    anchors = shop_accounts.groupBy("account").agg(F.min("shop_id").alias("anchor"))
    edges = join_lookup(shop_accounts, anchors, ["account"], "inner").select(
        "shop_id", "anchor"
    )
    components = connected_components(edges.toDF("a", "b")).toDF("shop_id", "component")

    # Count each account only at its anchor shop so that it is counted once per group.
    account_counts = anchors.groupBy(col("anchor").alias("shop_id")).agg(
        count("*").alias("accounts")
    )
    members = checkpoint(
        shops.join(components, "shop_id", "left")
        .join(account_counts, "shop_id", "left")
        .withColumn("component", coalesce("component", "shop_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("shop_id").alias("group_id"),
        count("*").alias("group_shops"),
        zeroifnull(F.sum("accounts")).alias("group_accounts"),
    )
    return join_lookup(members, groups, ["component"], "inner").drop(
        "component", "accounts"
    )


def _get_shop_accounts(market: Marketplace, shops: DataFrame) -> DataFrame:
    owners = market.shops.select("shop_id", col("seller_id").alias("account"))
    uploaders = market.products.select(
        "shop_id", col("created_by").alias("account")
    ).distinct()
    shop_accounts = union_by_name(
        owners, join_lookup(uploaders, shops, ["shop_id"], "semi")
    )
    staff_accounts = market.managers.select(col("am_id").alias("account"))
    return join_lookup(
        where_filled(shop_accounts, "account"), staff_accounts, ["account"], "anti"
    )


def _join_to_managed_shops(market: Marketplace, shop_metrics: DataFrame) -> DataFrame:
    shops = market.managed_shops.select("shop_id", "manager", "seller_id")
    return shops.join(shop_metrics, "shop_id", "left")
