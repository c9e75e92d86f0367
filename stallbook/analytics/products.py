"""Listing performance and unsold inventory metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, struct

from stallbook.functions.amounts import MONEY, sum_or_zero
from stallbook.operators.joins import join_asof, join_lookup
from stallbook.operators.keys import where_filled
from stallbook.plans.marketplace import Marketplace

PUBLISHED_STATUS = "published"


def line_listing_asof(market: Marketplace) -> DataFrame:
    """As-of join each sale to the latest listing of its SKU created on or before the sale date.

    Also computes the days listed and the discount, which is the list price minus the amount
    paid.
    """
    latest = F.max(struct("created_at", "product_id", "list_price"))
    listings = market.listings.groupBy("sku", col("listed_on").alias("sale_day")).agg(
        latest["product_id"].alias("product_id"),
        latest["list_price"].alias("list_price"),
    )
    listings = listings.withColumn("listed_on", col("sale_day"))
    return join_asof(market.sales, listings, "sku", "sale_day").select(
        "order_number",
        "ordered_at",
        "sku",
        "gmv",
        "product_id",
        "list_price",
        datediff("sale_day", "listed_on").alias("days_listed"),
        (col("list_price") - col("gmv")).cast(MONEY).alias("discount"),
    )


def unsold_listing_ageing(market: Marketplace) -> DataFrame:
    """Count each shop's published, never-sold listings by age bucket as of the run date."""
    age = col("age")
    published = (
        market.with_config(listed_statuses=(PUBLISHED_STATUS,))
        .listings.transform(where_filled, "shop_id", "sku")
        .withColumn("age", datediff(lit(market.config.run_date), "listed_on"))
        .filter(age >= 0)
    )
    unsold = join_lookup(
        published, market.sales.select("sku").distinct(), ["sku"], "anti"
    )
    return unsold.groupBy("shop_id").agg(
        count("*").alias("unsold_count"),
        count_if(age < 30).alias("age_0_29"),
        count_if(age.between(30, 89)).alias("age_30_89"),
        count_if(age.between(90, 364)).alias("age_90_364"),
        count_if(age >= 365).alias("age_365_up"),
        sum_or_zero("list_price").alias("asking_value"),
        F.max(age).alias("oldest_days"),
    )
