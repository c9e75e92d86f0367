"""The input to every report and analysis: a marketplace snapshot and the run's configuration."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.config import ReportConfig
from stallbook.functions.dates import parse_date
from stallbook.operators.frames import create_literal_df
from stallbook.operators.months import filter_by_month
from stallbook.plans.listings import filter_listed_products, parse_product_columns
from stallbook.plans.sales import filter_net_order_lines, parse_order_line_columns
from stallbook.plans.shops import (
    exclude_duplicated_shops,
    filter_managed_shops,
    join_shop_manager,
    count_pairs_per_shop,
)
from stallbook.sources.tables import read_table
from stallbook.storage.scratch import checkpoint

PRIOR_PREFIX = "prior_"


@dataclass(frozen=True)
class Marketplace:
    """The four input tables and the business entities derived from them.

    All DataFrames are lazy, and each table is opened on first access. Terms such as "sale" and
    "managed shop" are defined once here, so that all outputs use the same definitions.
    """

    spark: SparkSession
    config: ReportConfig
    open_table: Callable[[str], DataFrame]
    stored_sales: DataFrame | None = None
    stored_shops: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        config: ReportConfig,
        *,
        verify: bool = False,
    ) -> Marketplace:
        """Read the snapshot stored as ``<data_dir>/<table>.parquet``."""
        return cls(spark, config, partial(read_table, spark, data_dir, verify=verify))

    @classmethod
    def of(
        cls, spark: SparkSession, config: ReportConfig, **tables: DataFrame
    ) -> Marketplace:
        """Create a snapshot from the given DataFrames."""
        return cls(spark, config, tables.__getitem__)

    def with_tables(self, **tables: DataFrame) -> Marketplace:
        """Return a copy with the given tables replaced, for example by streaming DataFrames."""
        return replace(
            self, open_table=lambda t: tables[t] if t in tables else self.open_table(t)
        )

    def with_stored_sales(self, sales: DataFrame) -> Marketplace:
        """Return a copy that reads sales from stored monthly partitions of net order lines."""
        return replace(self, stored_sales=sales)

    def with_shops_assigned(self) -> Marketplace:
        """Return a copy with the shop-to-manager assignments eagerly checkpointed for reuse."""
        return replace(self, stored_shops=checkpoint(self.assigned_shops))

    def with_config(self, **overrides: object) -> Marketplace:
        """Return a copy with the given config overrides, for example a different run date."""
        return replace(
            self, config=replace(self.config, **overrides), stored_shops=None
        )

    @cached_property
    def order_lines(self) -> DataFrame:
        """One row per product within an order, with raw string columns."""
        return self.open_table("order_lines")

    @cached_property
    def products(self) -> DataFrame:
        """One row per product, with raw string columns."""
        return self.open_table("products")

    @cached_property
    def shops(self) -> DataFrame:
        """One row per shop, with raw string columns."""
        return self.open_table("shops")

    @cached_property
    def managers(self) -> DataFrame:
        """The manually maintained lookup table from staff account to name."""
        return self.open_table("managers")

    @cached_property
    def sales(self) -> DataFrame:
        """The net order lines, with parsed ``gmv``, ``sale_month`` and ``sale_day``."""
        if self.stored_sales is not None:
            return self.stored_sales.withColumn("sale_day", parse_date("ordered_at"))
        net_lines = filter_net_order_lines(
            self.order_lines, self.config.net_line_statuses
        )
        return parse_order_line_columns(net_lines)

    @cached_property
    def listings(self) -> DataFrame:
        """The products that went online, with ``list_price``, ``listed_month``, ``listed_on``."""
        return parse_product_columns(
            filter_listed_products(self.products, self.config.listed_statuses)
        )

    @cached_property
    def month_sales(self) -> DataFrame:
        """Sales in the reporting month."""
        return filter_by_month(self.sales, "ordered_at", self.config.month)

    @cached_property
    def recent_sales(self) -> DataFrame:
        """Sales in the reporting month and the previous month."""
        return filter_by_month(self.sales, "ordered_at", *self.config.period)

    @cached_property
    def recent_listings(self) -> DataFrame:
        """Listings created in the reporting month and the previous month."""
        return filter_by_month(self.listings, "created_at", *self.config.period)

    @cached_property
    def assignments(self) -> DataFrame:
        """All pairs of shop row and configured manager, including ambiguous ones."""
        shops_with_manager = join_shop_manager(self.shops, self.managers)
        return filter_managed_shops(shops_with_manager, self.config.managers)

    @cached_property
    def assigned_shops(self) -> DataFrame:
        """One row per shop id in :attr:`assignments`, with its assignment count in ``pairs``."""
        return (
            count_pairs_per_shop(self.assignments)
            if self.stored_shops is None
            else self.stored_shops
        )

    @cached_property
    def managed_shops(self) -> DataFrame:
        """One row per shop that is unambiguously assigned to a configured manager."""
        return exclude_duplicated_shops(self.assigned_shops)

    @cached_property
    def reported_managers(self) -> DataFrame:
        """One row per configured manager, so that managers with no data still appear in results."""
        return create_literal_df(
            self.spark, "manager string", zip(self.config.managers)
        )


def read_prior_and_current_dumps(
    spark: SparkSession, data_dir: str, config: ReportConfig
) -> tuple[Marketplace, Marketplace]:
    """Read the prior snapshot, stored as ``prior_<table>.parquet``, and the current one.

    The manager lookup table is maintained manually rather than exported, so both share it.
    """

    def read_prior_table(table: str) -> DataFrame:
        return read_table(
            spark, data_dir, table, prefix="" if table == "managers" else PRIOR_PREFIX
        )

    return Marketplace(spark, config, read_prior_table), Marketplace.read(
        spark, data_dir, config
    )
