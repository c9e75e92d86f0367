"""Sales: the order lines that were paid and not cancelled, and their gross merchandise value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from stallbook.config import PAID
from stallbook.functions.amounts import parse_amount, total
from stallbook.functions.dates import parse_date, parse_month
from stallbook.operators.keys import where_filled
from stallbook.operators.months import into_two_month_periods, filter_by_month
from stallbook.periods import shift_month


def is_net_line(statuses: Sequence[str]) -> Column:
    """Return a predicate for order lines that are sales. A null status may give null, not false."""
    return (col("order_status") == PAID) & col("line_status").isin(*statuses)


def filter_net_order_lines(
    order_lines: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    """Keep lines of paid orders whose ``line_status`` is in ``statuses``."""
    return order_lines.filter(is_net_line(statuses))


def parse_order_line_columns(order_lines: DataFrame) -> DataFrame:
    """Parse ``gmv`` and add ``sale_month`` and ``sale_day``, each null if parsing fails."""
    return order_lines.withColumns(
        {
            "gmv": parse_amount("gmv"),
            "sale_month": parse_month("ordered_at"),
            "sale_day": parse_date("ordered_at"),
        }
    )


def seller_gmv(sales: DataFrame, month: str) -> DataFrame:
    """Aggregate GMV and line counts per seller for ``month`` and the previous month in one pass.

    ``gmv_m``, ``gmv_prev_m`` and ``gmv_2m`` are null when there are no amounts to sum.
    """
    in_month = col("ordered_at").startswith(month)
    return (
        where_filled(
            filter_by_month(sales, "ordered_at", shift_month(month, -1), month),
            "seller_id",
        )
        .groupBy("seller_id")
        .agg(
            total(when(in_month, col("gmv"))).alias("gmv_m"),
            total(when(~in_month, col("gmv"))).alias("gmv_prev_m"),
            total("gmv").alias("gmv_2m"),
            count_if(in_month).alias("lines_m"),
            count("*").alias("lines_2m"),
        )
    )


def sales_per_seller(sales: DataFrame, period_col: str) -> DataFrame:
    """Aggregate ``line_count`` and ``gmv`` per non-null seller and ``sale_month`` or ``sale_day``."""
    return (
        where_filled(sales, "seller_id", period_col)
        .groupBy("seller_id", period_col)
        .agg(count("*").alias("line_count"), total("gmv").alias("gmv"))
    )


def seller_gmv_monthly(sales: DataFrame) -> DataFrame:
    """Compute each seller's one-month and two-month GMV for every reporting period with a sale."""
    is_current = col("is_current")
    return (
        into_two_month_periods(sales_per_seller(sales, "sale_month"), "sale_month")
        .groupBy("seller_id", "report_month")
        .agg(
            F.sum(when(is_current, col("line_count")).otherwise(0)).alias("lines_m"),
            total(when(is_current, col("gmv"))).alias("gmv_m"),
            total("gmv").alias("gmv_2m"),
        )
    )


def count_per_order(sales: DataFrame) -> DataFrame:
    """Count lines and non-null SKUs, sellers and amounts per order."""
    return (
        where_filled(sales, "order_number")
        .groupBy("order_number")
        .agg(
            count("*").alias("line_count"),
            count("sku").alias("sku_count"),
            count("seller_id").alias("seller_count"),
            count("gmv").alias("gmv_count"),
        )
    )


def count_distinct_orders(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the exact ``order_count``, overall or per group, ignoring null order numbers."""
    return sales.groupBy(*group_cols).agg(
        count_distinct("order_number").alias("order_count")
    )
