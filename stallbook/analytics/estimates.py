"""Approximate monthly metrics from fixed-size mergeable sketches, when exact ones cost too much."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from stallbook.functions.amounts import total
from stallbook.operators.keys import where_filled
from stallbook.operators.months import into_two_month_periods
from stallbook.plans.marketplace import Marketplace
from stallbook.storage.files import child_path
from stallbook.storage.month_table import MonthPartitionedTable

# 2**14 registers give a standard error of 0.8% at about 8 kB per sketch.
_HLL_LG_CONFIG_K = 14
_SKETCH_COLUMNS = {"orders": "order_number", "sellers": "seller_id", "skus": "sku"}
_SKETCH_SCHEMA = (
    "sale_month string, line_count bigint, orders binary, sellers binary, skus binary"
)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_sketch_table(spark: SparkSession, output_dir: str) -> MonthPartitionedTable:
    """Return the table that stores one row of HyperLogLog sketches per month."""
    return MonthPartitionedTable(
        spark, child_path(output_dir, "monthly_summaries"), _SKETCH_SCHEMA
    )


def write_monthly_sketches(
    market: Marketplace, output_dir: str
) -> MonthPartitionedTable:
    """Write order, seller and SKU sketches for each month's sales. Only sketches are shuffled."""

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)

    sketches = [
        build_sketch(column).alias(name) for name, column in _SKETCH_COLUMNS.items()
    ]
    by_month = where_filled(market.sales, "sale_month").groupBy("sale_month")
    table = monthly_sketch_table(market.spark, output_dir)
    table.replace_all(by_month.agg(count("*").alias("line_count"), *sketches))
    return table


def approx_monthly_distincts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders, sellers and SKUs per month using only the stored sketches.

    Sellers and SKUs are also estimated over each two-month period.
    """
    is_current = col("is_current")

    def estimate_month(name: str) -> Column:
        return F.max(when(is_current, hll_sketch_estimate(name))).alias(f"{name}_m")

    def estimate_two_months(name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_2m")

    periods = into_two_month_periods(sketches, "sale_month").groupBy("report_month")
    return periods.agg(
        F.max(when(is_current, col("line_count"))).alias("line_count"),
        *map(estimate_month, _SKETCH_COLUMNS),
        estimate_two_months("sellers"),
        estimate_two_months("skus"),
    ).transform(where_filled, "line_count")


def approx_order_value_quantiles(market: Marketplace) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per month."""
    orders = (
        where_filled(market.sales, "sale_month", "order_number")
        .groupBy(col("sale_month").alias("report_month"), "order_number")
        .agg(total("gmv").alias("value"))
        .transform(where_filled, "value")
    )
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return orders.groupBy("report_month").agg(
        count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def approx_heavy_sellers(market: Marketplace, share: float = 0.005) -> DataFrame:
    """Find each month's heavy hitters: sellers with at least ``share`` of its sales lines.

    The result includes every such seller and none below ``share / 2``. A frequent-items sketch
    tracking n sellers has a count error below 3/n of the month's lines. The sketch is sized for an
    error below ``share / 4`` and the threshold is the midpoint, ``0.75 * share``, so both
    guarantees hold despite estimation error.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(12 / share)
    top_sellers = call_function(
        "approx_top_k", col("seller_id"), lit(top_k), lit(max_tracked)
    )
    seller_counts = inline("top").alias("seller_id", "estimated_lines")
    return (
        where_filled(market.sales, "sale_month", "seller_id")
        .groupBy(col("sale_month").alias("report_month"))
        .agg(top_sellers.alias("top"), count("*").alias("month_lines"))
        .select("report_month", seller_counts, "month_lines")
        .filter(col("estimated_lines") >= col("month_lines") * share * 0.75)
    )
