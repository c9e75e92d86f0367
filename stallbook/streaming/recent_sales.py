"""Compute the recent-listing KPI from two streams, where a sale may arrive before its listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stallbook.operators.broadcast import broadcast_if_small, checkpoint_and_measure
from stallbook.operators.frames import union_by_name, sum_by_key
from stallbook.operators.joins import join_lookup
from stallbook.operators.keys import where_filled
from stallbook.operators.months import into_two_month_periods
from stallbook.plans.kpis import compute_weighted_matches
from stallbook.plans.marketplace import Marketplace
from stallbook.storage.files import child_path
from stallbook.storage.versioned import TotalsTable
from stallbook.streaming.totals import TotalsJob

_JOIN_KEYS = ["report_month", "sku"]


class RecentListingSalesStream(TotalsJob):
    """Incrementally updates ``lines_sold`` per manager from order line and product streams.

    A stream-stream join would buffer every row and emit every sale-listing pair. This job stores
    only counts per SKU and seller and adds each batch's delta: new sales times all listings to
    date, plus prior sales times new listings. Each row counts towards both reporting periods that
    cover its month, so the next month's KPI is ready on its cutoff day.
    """

    table_type = TotalsTable
    schema = "report_month string, manager string, lines_sold bigint"
    keys = ("report_month", "manager")

    def __init__(self, market: Marketplace, target: str) -> None:
        super().__init__(market, target)
        self._counts = TotalsTable(
            self.spark,
            child_path(target, "counts"),
            "report_month string, sku string, seller_id string, lines bigint, listings bigint",
            [*_JOIN_KEYS, "seller_id"],
        )

    def stream(self) -> DataFrame:
        sales_df = self.market.sales
        listings_df = self.market.listings
        return union_by_name(
            sales_df.select(
                col("sale_month").alias("month"),
                "sku",
                "seller_id",
                _unit_count_column("lines"),
            ),
            listings_df.select(
                col("listed_month").alias("month"),
                "sku",
                _unit_count_column("listings"),
            ),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        periods_df = into_two_month_periods(
            where_filled(batch_df, "month"), "month"
        ).drop("is_current")
        new_counts_df, stats = checkpoint_and_measure(
            sum_by_key(self._counts.keys, periods_df)
        )
        changed_keys_df = broadcast_if_small(
            new_counts_df.select(*_JOIN_KEYS).distinct(), stats["bytes"]
        )
        history_df = self._counts.history(before=batch_id)
        prior_counts_df = join_lookup(
            history_df, changed_keys_df, _JOIN_KEYS, "semi", match_nulls=True
        )
        self._counts.update(new_counts_df, batch_id)
        self.table.update(self._added(new_counts_df, prior_counts_df), batch_id)

    def read(self, month: str | None = None) -> DataFrame:
        """Read the KPI for ``month``, defaulting to the run date's reporting month."""
        month_filter = col("report_month") == (month or self.market.config.month)
        history_df = self.table.history().filter(month_filter).drop("report_month")
        return sum_by_key(["manager"], history_df, self.market.reported_managers)

    def _added(self, new_counts_df: DataFrame, prior_counts_df: DataFrame) -> DataFrame:
        counts_df = union_by_name(
            new_counts_df.withColumn("is_new", lit(True)), prior_counts_df
        )
        is_new = col("is_new")
        listings = col("listings")
        listing_counts_df = (
            counts_df.filter(listings > 0)
            .groupBy(*_JOIN_KEYS)
            .agg(
                F.sum(listings).alias("so_far"),
                F.sum(when(is_new, listings)).alias("just_now"),
            )
        )
        new_matches = when(is_new, col("so_far")).otherwise(col("just_now"))
        sales_df = counts_df.filter(col("lines") > 0)
        matched_df = join_lookup(
            sales_df, listing_counts_df, _JOIN_KEYS, "inner", match_nulls=True
        )
        matched_df = matched_df.withColumn("listing_matches", new_matches)
        return sum_by_key(
            self.keys,
            compute_weighted_matches(matched_df, self.managed_shops, "report_month"),
        )


def _unit_count_column(name: str) -> Column:
    return lit(1).alias(name)
