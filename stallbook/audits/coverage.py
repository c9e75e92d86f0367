"""Audit which sales and shops the report covers, and why the rest are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, lit, trim, when

from stallbook.functions.amounts import sum_or_zero
from stallbook.operators.frames import sum_by_key
from stallbook.operators.joins import join_lookup
from stallbook.plans.marketplace import Marketplace


def gmv_reconciliation(market: Marketplace) -> DataFrame:
    """Reconcile the month's marketplace GMV with the total of the report's GMV column.

    Sellers are grouped by coverage status (``standing``). ``gmv`` sums to the marketplace total and
    ``reported_gmv`` to the report total, which excludes sellers without a managed shop and counts
    the others once per managed shop.
    """

    def flag_sellers(shops: DataFrame, flag: str) -> DataFrame:
        return shops.select(
            "seller_id", col("seller_id").isNotNull().cast("int").alias(flag)
        )

    sellers = sum_by_key(
        ["seller_id"],
        market.month_sales.select("seller_id", lit(1).alias("lines"), "gmv"),
        flag_sellers(market.shops, "known"),
        flag_sellers(market.assignments, "assigned"),
        flag_sellers(market.managed_shops, "managed"),
    )
    coverage_status = (
        when(col("managed") > 1, "several_managed_shops")
        .when(col("managed") == 1, "one_managed_shop")
        .when(col("assigned") > 0, "only_repeated_shops")
        .when(col("known") > 0, "unmanaged")
        .when(col("seller_id").isNotNull(), "without_shop")
        .otherwise("no_seller")
    )
    return (
        sellers.filter(col("lines") > 0)
        .groupBy(coverage_status.alias("standing"))
        .agg(
            count("seller_id").alias("seller_count"),
            F.sum("lines").alias("line_count"),
            sum_or_zero("gmv").alias("gmv"),
            sum_or_zero(col("gmv") * col("managed")).alias("reported_gmv"),
        )
    )


def manager_lookup_audit(market: Marketplace) -> DataFrame:
    """Find entries in the manually maintained manager lookup that drop shops from the report.

    ``problem`` is ``near_miss`` if a name differs from a reported one only in case, accents or
    leading/trailing spaces, or ``repeated_id`` if an ID maps to reported managers more than once.
    ``shop_rows`` is the number of affected shop rows.
    """
    name = col("manager")
    reported_names = market.config.managers
    is_reported = name.isin(*reported_names)
    counts_by_id = sum_by_key(
        ["am_id"],
        market.shops.select("am_id", lit(1).alias("shop_rows")),
        market.managers.filter(is_reported).select("am_id", lit(1).alias("entries")),
    )
    candidates = market.managers.filter(
        collate(trim(name), "UNICODE_CI_AI").isin(*reported_names)
    )
    problem = when(~is_reported, "near_miss").when(col("entries") > 1, "repeated_id")
    return (
        join_lookup(candidates.distinct(), counts_by_id, ["am_id"], match_nulls=True)
        .filter(problem.isNotNull())
        .select("am_id", "manager", problem.alias("problem"), "shop_rows")
        .fillna(0, ["shop_rows"])
    )
