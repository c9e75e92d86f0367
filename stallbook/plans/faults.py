"""Data quality checks on the report's input, and their enforcement in strict mode."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    struct,
    when,
)

from stallbook.errors import DuplicateKeyError, UnreadableValueError
from stallbook.functions.amounts import is_valid_amount
from stallbook.functions.dates import has_valid_month, within_months
from stallbook.functions.logic import false_if_null
from stallbook.operators.frames import create_literal_df, union_by_name, sum_by_key
from stallbook.plans.listings import filter_listed_products
from stallbook.plans.marketplace import Marketplace
from stallbook.plans.sales import filter_net_order_lines
from stallbook.plans.shops import find_duplicated_shop_ids
from stallbook.storage.files import child_path
from stallbook.storage.month_table import MonthPartitionedTable

logger = logging.getLogger(__name__)

DUPLICATE_SHOP_CHECK = "repeated_shop"
LISTING_DATE_CHECK = "listing_date"
LINE_DATE_CHECK = "line_date"
LINE_AMOUNT_CHECK = "line_amount"

ALL_CHECKS = (
    DUPLICATE_SHOP_CHECK,
    LISTING_DATE_CHECK,
    LINE_DATE_CHECK,
    LINE_AMOUNT_CHECK,
)
VALUE_CHECKS = (LISTING_DATE_CHECK, LINE_DATE_CHECK, LINE_AMOUNT_CHECK)
MANAGER_KPI_CHECKS = (DUPLICATE_SHOP_CHECK, LISTING_DATE_CHECK, LINE_DATE_CHECK)
ORDER_COUNT_CHECKS = (LINE_DATE_CHECK,)

VIOLATION_SCHEMA = (
    "check_name string, source_table string, record_key string, column_name string, "
    "raw_value string, blocks_report boolean"
)


def find_violations(
    market: Marketplace, checks: Sequence[str] = ALL_CHECKS
) -> DataFrame:
    """Return one row per duplicate managed shop or invalid value, with the full input ``record``.

    Only listings and sales are validated, and nulls count as missing, not invalid. An invalid amount
    sets ``blocks_report`` only within the two-month reporting period. An invalid date always does,
    because its row might fall in that period. Only the tables needed by ``checks`` are read.
    """
    config = market.config
    violation_dfs = []
    if DUPLICATE_SHOP_CHECK in checks:
        duplicate_shops = find_duplicated_shop_ids(market.assigned_shops)
        violation = _build_violation_column(DUPLICATE_SHOP_CHECK, "shop_id", lit(True))
        violation_dfs.append(
            _explode_violations(duplicate_shops, "shops", "shop_id", violation)
        )
    if LISTING_DATE_CHECK in checks:
        listings = filter_listed_products(market.products, config.listed_statuses)
        violation = _build_violation_column(
            LISTING_DATE_CHECK, "created_at", ~has_valid_month("created_at")
        )
        violation_dfs.append(
            _explode_violations(listings, "products", "product_id", violation)
        )
    if LINE_DATE_CHECK in checks or LINE_AMOUNT_CHECK in checks:
        lines = filter_net_order_lines(market.order_lines, config.net_line_statuses)
        in_report_period = false_if_null(within_months("ordered_at", *config.period))
        date_violation = _build_violation_column(
            LINE_DATE_CHECK, "ordered_at", ~has_valid_month("ordered_at")
        )
        amount_violation = _build_violation_column(
            LINE_AMOUNT_CHECK, "gmv", ~is_valid_amount("gmv"), in_report_period
        )
        violation_dfs.append(
            _explode_violations(
                lines, "order_lines", "order_number", date_violation, amount_violation
            )
        )
    return union_by_name(*violation_dfs).filter(col("check_name").isin(*checks))


def filter_recent_or_invalid_lines(market: Marketplace) -> DataFrame:
    """Return the sales needed for publishing: those in the two-month period or with a violation."""
    lines = filter_net_order_lines(market.order_lines, market.config.net_line_statuses)
    is_recent = within_months("ordered_at", *market.config.period)
    return lines.filter(
        is_recent | ~has_valid_month("ordered_at") | ~is_valid_amount("gmv")
    )


def filter_recent_or_invalid_products(market: Marketplace) -> DataFrame:
    """Return recent or invalid listings, nulling the columns that the KPI and checks do not use."""
    listings = filter_listed_products(market.products, market.config.listed_statuses)
    is_recent = within_months("created_at", *market.config.period)
    filtered_listings = listings.filter(is_recent | ~has_valid_month("created_at"))
    unused_cols = "created_by", "shop_id", "shop_name", "price"
    return filtered_listings.withColumns(
        dict.fromkeys(unused_cols, lit(None).cast("string"))
    )


def get_violations_table(spark: SparkSession, output_dir: str) -> MonthPartitionedTable:
    """Return the violations side output table, partitioned by reporting month."""
    return MonthPartitionedTable(
        spark,
        child_path(output_dir, "faults"),
        f"report_month string, {VIOLATION_SCHEMA}",
    )


def write_violations(market: Marketplace, output_dir: str) -> None:
    """Overwrite the reporting month's partition with this snapshot's violations.

    The full ``record`` is dropped to avoid reading every input column on each run.
    """
    table = get_violations_table(market.spark, output_dir)
    violations = find_violations(market).drop("record")
    write_result = table.replace_month(
        violations.hint("rebalance"), market.config.month
    )
    if write_result.rows:
        logger.info("Listed %d faults in %s", write_result.rows, table.path)


def check_results(market: Marketplace) -> DataFrame:
    """Count the violations that would fail a strict run, as ``offenders`` per check."""
    blocking_violations = find_violations(market).filter("blocks_report")
    return sum_by_key(
        ["check_name"],
        blocking_violations.select("check_name", lit(1).alias("offenders")),
        create_literal_df(market.spark, "check_name string", zip(ALL_CHECKS)),
    )


def enforce_checks(market: Marketplace, checks: Sequence[str] = ALL_CHECKS) -> None:
    """Raise if any of the ``checks`` finds a blocking violation. No-op outside strict mode."""
    if not market.config.strict:
        return
    violation = (
        find_violations(market, checks).filter("blocks_report").drop("record").first()
    )
    if violation is None:
        return
    if violation.check_name == DUPLICATE_SHOP_CHECK:
        raise DuplicateKeyError(
            f"shop {violation.record_key} repeats among the managed shops"
        )
    location = (
        f"{violation.source_table}.{violation.column_name} of {violation.record_key}"
    )
    raise UnreadableValueError(f"cannot read {violation.raw_value!r} in {location}")


def _build_violation_column(
    check_name: str, column: str, condition: Column, blocks_report: Column | bool = True
) -> Column:
    details = struct(
        lit(check_name).alias("check_name"),
        lit(column).alias("column_name"),
        col(column).alias("raw_value"),
        lit(blocks_report).alias("blocks_report"),
    )
    return when(condition, details)


def _explode_violations(
    df: DataFrame, source_table: str, key: str, *violation_cols: Column
) -> DataFrame:
    return (
        df.filter(coalesce(*violation_cols).isNotNull())
        .withColumn("fault", explode(array_compact(array(*violation_cols))))
        .select(
            "fault.check_name",
            lit(source_table).alias("source_table"),
            col(key).alias("record_key"),
            "fault.column_name",
            "fault.raw_value",
            "fault.blocks_report",
            map_from_arrays(lit(df.columns), array(*df.columns)).alias("record"),
        )
    )
