"""Layout of the output tables in a target folder, shared by writers and readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from stallbook.operators.frames import union_by_name, sum_by_key
from stallbook.operators.joins import join_lookup
from stallbook.periods import checked_month
from stallbook.plans.faults import get_violations_table
from stallbook.plans.scorecard import REPORT_COLUMNS
from stallbook.storage.files import child_path, list_names, touch
from stallbook.storage.month_table import MonthPartitionedTable

STARTED = "started"
FINISHED = "finished"

_REPORT_SCHEMA = ", ".join(
    ["row_no bigint", *(f"{column} string" for column in REPORT_COLUMNS)]
)
_SCORECARD_SCHEMA = (
    "shop_id string, manager string, first_listed_at string, listings_m bigint, "
    "listings_prev_m bigint, gmv_m decimal(18,2), gmv_2m decimal(18,2)"
)


class OutputTables:
    """The published tables, each partitioned by ``report_month``, and the publication log."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        def define_table(
            name: str, schema: str, cells_per_row: int = 1
        ) -> MonthPartitionedTable:
            schema = f"report_month string, {schema}"
            return MonthPartitionedTable(
                spark, child_path(target, name), schema, cells_per_row
            )

        self.spark = spark
        self.target = target
        self.reports = define_table("shop_report", _REPORT_SCHEMA, len(REPORT_COLUMNS))
        self.manager_history = define_table(
            "recent_listing_sales", "manager string, lines_sold bigint"
        )
        self.order_history = define_table("monthly_order_count", "order_count bigint")
        self.scorecards = define_table("shop_scorecard", _SCORECARD_SCHEMA, 7)
        self.faults = get_violations_table(spark, target)

    def state(self, month: str) -> str | None:
        """Return the state of the month's latest publication, or ``None`` if there is none.

        While it is ``STARTED``, the report may come from a later run than the histories.
        """
        entries = list_names(self.spark, self._log(month))
        return entries[-1].partition("-")[2] if entries else None

    def mark(self, month: str, state: str) -> None:
        """Append a state to the month's log. Entries are empty marker files, so this is atomic."""
        sequence_number = len(list_names(self.spark, self._log(month)))
        touch(
            self.spark, child_path(self._log(month), f"{sequence_number:06d}-{state}")
        )

    def receipt(self, month: str) -> DataFrame:
        """Return each output's stored row count, cell count and control total for the month."""

        def summarize_output(
            name: str, table: MonthPartitionedTable, control_column: Column
        ) -> DataFrame:
            return table.read(month).agg(
                lit(name).alias("output_name"),
                lit(month).alias("report_month"),
                count("*").alias("row_count"),
                (count("*") * table.cells_per_row).alias("cell_count"),
                zeroifnull(F.sum(control_column.cast("bigint"))).alias("control_total"),
            )

        return union_by_name(
            summarize_output("shop_report", self.reports, col("listings_m")),
            summarize_output(
                "recent_listing_sales", self.manager_history, col("lines_sold")
            ),
            summarize_output(
                "monthly_order_count", self.order_history, col("order_count")
            ),
        )

    def report_with_kpis(self, month: str) -> DataFrame:
        """Return the month's stored report with the manager KPI and order count on each row."""
        join_keys = ["report_month", "manager"]
        report_df = join_lookup(
            self.reports.read(month), self.manager_history.read(month), join_keys
        )
        return report_df.withColumn("order_count", self._order_count(month))

    def summary_by_manager(self, month: str) -> DataFrame:
        """Summarize the month's three stored outputs by manager."""
        shops_df = self.reports.read(month).select(
            "manager", lit(1).alias("report_rows"), col("listings_m").cast("bigint")
        )
        summary_df = sum_by_key(
            ["manager"], shops_df, self.manager_history.read(month).drop("report_month")
        )
        return summary_df.withColumn("order_count", self._order_count(month))

    def _order_count(self, month: str) -> Column:
        return self.order_history.read(month).select("order_count").scalar()

    def _log(self, month: str) -> str:
        return child_path(child_path(self.target, "publications"), checked_month(month))
