"""Store sales as a typed table partitioned by month, so a report reads only its two months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from stallbook.functions.amounts import is_valid_amount
from stallbook.functions.dates import parse_month
from stallbook.operators.keys import where_filled
from stallbook.plans.marketplace import Marketplace
from stallbook.plans.sales import filter_net_order_lines
from stallbook.session import run_concurrently
from stallbook.storage.files import child_path
from stallbook.storage.month_table import MonthPartitionedTable
from stallbook.storage.versioned_folder import VersionedFolder

_SCHEMA = (
    "sale_month string, order_number string, ordered_at string, sku string, seller_id string, "
    "gmv decimal(18,2)"
)


def net_lines_versions(spark: SparkSession, target: str) -> VersionedFolder:
    """Return the versioned folder of the sales and their side output, with one version per dump."""
    return VersionedFolder(spark, child_path(target, "net_lines"))


def net_lines_table(spark: SparkSession, target: str) -> MonthPartitionedTable:
    """Return the sales table. Pass the months you need to :meth:`Marketplace.with_stored_sales`."""
    return _sales_table(spark, _current(spark, target))


def read_invalid_lines(spark: SparkSession, target: str) -> DataFrame:
    """Read the side output of lines with no month (excluded from sales) or an invalid amount."""
    return spark.read.parquet(child_path(_current(spark, target), "unreadable"))


def write_net_lines(market: Marketplace, target: str) -> MonthPartitionedTable:
    """Overwrite the sales table from this dump, dropping months that are no longer in it.

    Readers see the previous version until the new one is fully written.
    """
    net_lines_df = filter_net_order_lines(
        market.order_lines, market.config.net_line_statuses
    )
    missing_month = parse_month("ordered_at").isNull()
    invalid_amount = ~is_valid_amount("gmv")
    reason = when(missing_month, "no_month").when(invalid_amount, "unreadable_amount")
    invalid_df = where_filled(net_lines_df.withColumn("reason", reason), "reason").hint(
        "rebalance"
    )
    with net_lines_versions(market.spark, target).new_version() as version_dir:
        table = _sales_table(market.spark, version_dir)
        run_concurrently(
            market.spark,
            [
                lambda: table.replace_all(where_filled(market.sales, "sale_month")),
                lambda: invalid_df.write.parquet(child_path(version_dir, "unreadable")),
            ],
        )
    return table


def _sales_table(spark: SparkSession, version_dir: str) -> MonthPartitionedTable:
    return MonthPartitionedTable(spark, child_path(version_dir, "sales"), _SCHEMA)


def _current(spark: SparkSession, target: str) -> str:
    version_dir = net_lines_versions(spark, target).current()
    if version_dir is None:
        raise FileNotFoundError(
            f"there is no complete copy of the net lines in {target}"
        )
    return version_dir
