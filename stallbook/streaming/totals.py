"""Running totals of sales and listings.

Each job takes a :class:`Marketplace` with streaming order lines or products. Input is append-only,
with no corrections. There is no watermark, because lines arriving months late must still be
counted, so results are independent of arrival order and batching. Stored data is also independent
of the run date: totals are kept for all months, and the reporting month is selected at read time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, when

from stallbook.functions.amounts import sum_or_zero
from stallbook.operators.joins import join_lookup
from stallbook.operators.keys import where_filled
from stallbook.periods import shift_month
from stallbook.plans.marketplace import Marketplace
from stallbook.plans.sales import sales_per_seller
from stallbook.plans.shops import count_shops_per_seller
from stallbook.storage.files import child_path
from stallbook.storage.scratch import checkpoint
from stallbook.storage.versioned import KeyedTable, TotalsTable, UpsertTable
from stallbook.streaming.job import StreamJob


class TotalsJob(StreamJob):
    """Base class for streams that write to one keyed table, configured by the class attributes."""

    table_type: type[KeyedTable]
    schema: str
    keys: tuple[str, ...]

    def __init__(self, market: Marketplace, target: str) -> None:
        super().__init__(market.spark, target)
        self.market = market
        self.table = self.table_type(
            self.spark, child_path(target, "totals"), self.schema, self.keys
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.update(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    @cached_property
    def managed_shops(self) -> DataFrame:
        """Each managed shop's seller and manager, checkpointed to avoid recomputing per batch."""
        return checkpoint(self.market.managed_shops.select("seller_id", "manager"))


class SellerGmvStream(TotalsJob):
    """Aggregates monthly sales and GMV per seller. Each batch writes only the updated totals."""

    keeps_state = True
    table_type = UpsertTable
    schema = "seller_id string, sale_month string, line_count bigint, gmv decimal(18,2)"
    keys = ("seller_id", "sale_month")

    def stream(self) -> DataFrame:
        return sales_per_seller(self.market.sales, "sale_month")


class ShopListingsStream(TotalsJob):
    """Tracks each shop's first and last listing times and listing counts, as on the scorecard."""

    keeps_state = True
    table_type = UpsertTable
    schema = (
        "shop_id string, listed_month string, first_listed_at string, last_listed_at string, "
        "listings bigint"
    )
    keys = ("shop_id", "listed_month")

    def stream(self) -> DataFrame:
        return (
            where_filled(self.market.listings, *self.keys)
            .groupBy(*self.keys)
            .agg(
                F.min("created_at").alias("first_listed_at"),
                F.max("created_at").alias("last_listed_at"),
                count("sku").alias("listings"),
            )
        )

    def read(self, month: str | None = None) -> DataFrame:
        """Read the listing metrics for ``month``, defaulting to the run date's reporting month."""
        month = month or self.market.config.month

        def sum_listings(period: str) -> Column:
            return F.sum(
                when(col("listed_month") == period, col("listings")).otherwise(0)
            )

        grouped_by_shop = self.table.read().groupBy("shop_id")
        return grouped_by_shop.agg(
            F.min("first_listed_at").alias("first_listed_at"),
            F.max("last_listed_at").alias("last_listed_at"),
            sum_listings(month).alias("listings_m"),
            sum_listings(shift_month(month, -1)).alias("listings_prev_m"),
            F.sum("listings").alias("listings_total"),
        )


class OrderCountStream(TotalsJob):
    """Maintains an exact distinct order count per month, even when an order spans batches.

    The state stores the first and last batch timestamps per order and month. An order is new if
    the two are equal. ``dropDuplicates`` would give the same result but shuffles every line,
    whereas partial aggregation first reduces a large order to one row per task.
    """

    keeps_state = True
    table_type = TotalsTable
    schema = "report_month string, order_count bigint"
    keys = ("report_month",)

    def stream(self) -> DataFrame:
        return (
            where_filled(self.market.sales, "sale_month", "order_number")
            .withColumn("batch_time", current_timestamp())
            .groupBy(col("sale_month").alias("report_month"), "order_number")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        delta_df = batch_df.groupBy("report_month").agg(
            count_if("is_new").alias("order_count")
        )
        self.table.update(delta_df, batch_id)


class ManagerDailyGmvStream(TotalsJob):
    """Aggregates daily sales per account manager. A sale counts once per manager of its seller.

    Each batch is pre-aggregated by seller and day before it is joined to the shops, which a join
    in the streaming query would not allow.
    """

    table_type = TotalsTable
    schema = "manager string, sale_day date, line_count bigint, gmv decimal(18,2)"
    keys = ("manager", "sale_day")

    def stream(self) -> DataFrame:
        return self.market.sales.select("seller_id", "sale_day", "gmv")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        managers_df = count_shops_per_seller(self.managed_shops)
        delta_df = (
            join_lookup(
                sales_per_seller(batch_df, "sale_day"),
                managers_df,
                ["seller_id"],
                "inner",
            )
            .groupBy(*self.keys)
            .agg(
                F.sum("line_count").alias("line_count"), sum_or_zero("gmv").alias("gmv")
            )
        )
        self.table.update(delta_df, batch_id)
