"""Streaming month-end close with support for late-arriving order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from stallbook.functions.amounts import zero_if_null, total, sum_or_zero
from stallbook.operators.frames import create_literal_df, sum_by_key
from stallbook.operators.keys import where_filled
from stallbook.periods import get_reporting_month
from stallbook.plans.marketplace import Marketplace
from stallbook.session import run_concurrently
from stallbook.storage.append_table import AppendTable
from stallbook.storage.files import child_path
from stallbook.storage.scratch import cached
from stallbook.storage.versioned import SnapshotTable, UpsertTable
from stallbook.streaming.clock import Clock, ClockRule
from stallbook.streaming.job import StreamJob

_WATERMARK_SCHEMA = "day date, days array<date>, orders array<bigint>"
_ORDER_SCHEMA = (
    "report_month string, order_number string, line_count bigint, gmv decimal(18,2)"
)
_CLOSED_MONTH_SCHEMA = (
    "report_month string, order_count bigint, line_count bigint, gmv decimal(18,2)"
)
_CORRECTION_SCHEMA = (
    "report_month string, order_number string, ordered_at string, sku string, seller_id string, "
    "gmv decimal(18,2)"
)


class MonthCloseStream(StreamJob):
    """Finalizes a month's orders and GMV once the watermark reaches the next month's cutoff day.

    The watermark is the latest day that meets the order thresholds in ``policy``, so a few
    mistyped dates cannot advance it. As in Spark, it advances after each batch, so the batch that
    crosses the cutoff is counted in full. Unlike Spark's watermark, it never drops late data: late
    sales for a closed month go to the corrections table, and finalized totals never change.
    """

    def __init__(
        self, market: Marketplace, target: str, policy: ClockRule = ClockRule()
    ) -> None:
        spark = market.spark
        super().__init__(spark, target)
        self.market = market
        self.rule = policy
        self._clock = SnapshotTable(
            spark, child_path(target, "clock"), _WATERMARK_SCHEMA
        )
        self._orders = AppendTable(spark, child_path(target, "orders"), _ORDER_SCHEMA)
        self._frozen = UpsertTable(
            spark, child_path(target, "frozen"), _CLOSED_MONTH_SCHEMA, ["report_month"]
        )
        self._corrections = AppendTable(
            spark, child_path(target, "corrections"), _CORRECTION_SCHEMA
        )

    def stream(self) -> DataFrame:
        return where_filled(self.market.sales, "sale_month").select(
            col("sale_month").alias("report_month"),
            "order_number",
            "ordered_at",
            "sku",
            "seller_id",
            "gmv",
            "sale_day",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_watermark = self._read_clock(before=batch_id)
        was_closed = self._is_closed(prev_watermark)
        with cached(batch_df) as sales_df:
            orders_df = (
                where_filled(sales_df, "sale_day")
                .select("sale_day", "order_number")
                .distinct()
            )
            watermark = prev_watermark.after(
                dict(orders_df.groupBy("sale_day").count().collect()), self.rule
            )
            on_time_df = (
                sales_df.filter(~was_closed)
                .groupBy("report_month", "order_number")
                .agg(count("*").alias("line_count"), total("gmv").alias("gmv"))
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self._orders.append(on_time_df, batch_id),
                    lambda: self._corrections.append(
                        sales_df.filter(was_closed), batch_id
                    ),
                ],
            )
        if self._first_open_month(watermark) != self._first_open_month(prev_watermark):
            self._frozen.update(
                self._figures(self._is_closed(watermark) & ~was_closed), batch_id
            )
        watermark_row = (
            watermark.day,
            list(watermark.witnesses),
            list(watermark.witnesses.values()),
        )
        self._clock.replace(
            create_literal_df(self.spark, _WATERMARK_SCHEMA, [watermark_row]), batch_id
        )

    def read(self) -> DataFrame:
        """Return each month's finalized or provisional totals, along with its late sales totals."""
        is_closed = self._is_closed(self._read_clock())
        late_df = self.corrections().select(
            "report_month", lit(1).alias("late_lines"), col("gmv").alias("late_gmv")
        )
        closed_df = self._frozen.read().filter(is_closed)
        return sum_by_key(
            ["report_month"], closed_df, self._figures(~is_closed), late_df
        ).select(
            "report_month",
            is_closed.alias("is_closed"),
            "order_count",
            "line_count",
            zero_if_null("gmv").alias("gmv"),
            "late_lines",
            zero_if_null("late_gmv").alias("late_gmv"),
        )

    def corrections(self) -> DataFrame:
        """Read the sales that arrived after their month had closed."""
        return self._corrections.read()

    def _figures(self, month_filter: Column) -> DataFrame:
        return (
            self._orders.read()
            .filter(month_filter)
            .groupBy("report_month")
            .agg(
                count_distinct("order_number").alias("order_count"),
                F.sum("line_count").alias("line_count"),
                sum_or_zero("gmv").alias("gmv"),
            )
        )

    def _read_clock(self, before: int | None = None) -> Clock:
        row = self._clock.read(before).first()
        return (
            Clock(row.day, dict(zip(row.days, row.orders, strict=True)))
            if row
            else Clock()
        )

    def _first_open_month(self, watermark: Clock) -> str:
        return (
            get_reporting_month(watermark.day, self.market.config.cutoff_day)
            if watermark.day
            else ""
        )

    def _is_closed(self, watermark: Clock) -> Column:
        return col("report_month") < self._first_open_month(watermark)
