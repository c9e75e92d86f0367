"""Column profiling and status coverage for a dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, struct, when, zeroifnull

from stallbook.functions.amounts import parse_amount, sum_or_zero
from stallbook.functions.dates import month_to_index, parse_month, index_to_month
from stallbook.functions.logic import false_if_null
from stallbook.operators.frames import union_by_name
from stallbook.plans.listings import is_listing
from stallbook.plans.marketplace import Marketplace
from stallbook.plans.sales import is_net_line

PROFILED_TABLES = ("order_lines", "products", "shops", "managers")


def column_profile(market: Marketplace) -> DataFrame:
    """Return each input column's null count, distinct count, max length and most frequent value.

    Each column is scanned once and aggregated separately, so a task only holds the distinct values
    of one column in one partition. Values are aggregated into frequencies before any comparison,
    so skewed values add no extra cost.
    """
    tables = {name: market.open_table(name) for name in PROFILED_TABLES}
    return union_by_name(
        *(
            _profile_column(name, df, column)
            for name, df in tables.items()
            for column in df.columns
        )
    )


def _profile_column(table_name: str, df: DataFrame, col_name: str) -> DataFrame:
    value_counts = df.groupBy(col(col_name).alias("value")).agg(
        count("*").alias("copies")
    )
    is_not_null = col("value").isNotNull()
    frequency = col("copies")
    most_frequent = F.min(
        when(is_not_null, struct((-frequency).alias("rarity"), "value"))
    )
    # A global aggregate keeps one running minimum. Grouping keys would make Spark sort all values.
    return value_counts.agg(
        lit(table_name).alias("source_table"),
        lit(col_name).alias("column_name"),
        zeroifnull(F.sum(frequency)).alias("row_count"),
        zeroifnull(F.sum(when(~is_not_null, frequency))).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        zeroifnull(-most_frequent["rarity"]).alias("top_count"),
    )


def status_coverage(market: Marketplace) -> DataFrame:
    """Summarize rows, amounts and month range per status, and flag those the report includes."""
    config = market.config
    line_coverage = market.order_lines.groupBy("order_status", "line_status").agg(
        lit("order_lines").alias("source_table"),
        *_build_coverage_aggregates(
            is_net_line(config.net_line_statuses), "gmv", "ordered_at"
        ),
    )
    product_coverage = market.products.groupBy("status").agg(
        lit("products").alias("source_table"),
        *_build_coverage_aggregates(
            is_listing(config.listed_statuses), "price", "created_at"
        ),
    )
    coverage = union_by_name(
        line_coverage.withColumnRenamed("line_status", "item_status"),
        product_coverage.withColumnRenamed("status", "item_status"),
    )
    return coverage.select(
        "source_table", *(c for c in coverage.columns if c != "source_table")
    )


def _build_coverage_aggregates(
    is_counted: Column, amount_col: str, date_col: str
) -> list[Column]:
    # Integer month indexes allow a hash aggregate; min/max on strings would force a sort aggregate.
    month_index = month_to_index(parse_month(date_col))
    return [
        false_if_null(is_counted).alias("is_counted"),
        count("*").alias("row_count"),
        sum_or_zero(parse_amount(amount_col)).alias("total_amount"),
        index_to_month(F.min(month_index)).alias("first_month"),
        index_to_month(F.max(month_index)).alias("last_month"),
    ]
