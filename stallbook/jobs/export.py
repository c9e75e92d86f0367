"""Export a published month as CSV for spreadsheet users."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    zeroifnull,
)

from stallbook.errors import UnpublishedMonthError
from stallbook.jobs.outputs import FINISHED, STARTED, OutputTables
from stallbook.operators.frames import union_by_name
from stallbook.operators.ranking import with_row_number
from stallbook.plans.scorecard import REPORT_COLUMNS
from stallbook.session import run_concurrently
from stallbook.storage.files import child_path

EXPORTS = ("shop_report", "recent_listing_sales", "monthly_order_count")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_publication(
    spark: SparkSession,
    target: str,
    destination: str,
    month: str,
    managers: Sequence[str],
) -> None:
    """Write a month's stored report and both KPI histories as CSV, overwriting any previous export.

    Each of the :data:`EXPORTS` is a folder in ``destination``. Read in file name order, its files
    contain the report sorted by row number, or a history sorted oldest month first. The manager
    history is pivoted to one column per name in ``managers``. Nulls are written as empty fields
    and empty strings as ``""``.

    Raises:
        UnpublishedMonthError: If the month's publication has not finished. Nothing is written.
    """
    outputs = OutputTables(spark, target)
    if (state := outputs.state(month)) != FINISHED:
        reason = (
            "is unfinished; run it again first"
            if state == STARTED
            else "has not been made"
        )
        raise UnpublishedMonthError(f"the publication of {month} in {target} {reason}")
    manager_sums = [
        F.sum(when(col("manager") == name, col("lines_sold"))) for name in managers
    ]
    by_month = outputs.manager_history.read().groupBy("report_month")
    pivoted_df = by_month.agg(*map(zeroifnull, manager_sums)).toDF(
        "report_month", *managers
    )
    history_dfs = pivoted_df, outputs.order_history.read()
    export_dfs = [
        outputs.reports.read(month).orderBy("row_no").select(*REPORT_COLUMNS),
        *(df.repartition(1).sortWithinPartitions("report_month") for df in history_dfs),
    ]
    writes = [
        partial(
            df.write.csv,
            child_path(destination, name),
            mode="overwrite",
            **_CSV_OPTIONS,
        )
        for name, df in zip(EXPORTS, export_dfs, strict=True)
    ]
    run_concurrently(spark, writes)


def read_exported_cells(spark: SparkSession, destination: str) -> DataFrame:
    """Read an export back for verification, as one row per cell with its position and header."""

    def read_cells(name: str) -> DataFrame:
        csv_df = spark.read.csv(
            child_path(destination, name), multiLine=True, lineSep="\n", **_CSV_OPTIONS
        )
        headers = csv_df.columns
        indexed_df = csv_df.select(
            array("*").alias("cells"),
            col("_metadata.file_name").alias("file"),
            monotonically_increasing_id().alias("line"),
        )
        return (
            with_row_number(indexed_df, ["file", "line"], "row_no")
            .select("row_no", posexplode("cells"))
            .select(
                lit(name).alias("output_name"),
                "row_no",
                (col("pos") + 1).alias("column_no"),
                lit(headers)[col("pos")].alias("column_name"),
                coalesce("col", lit("")).alias("cell_text"),
            )
        )

    return union_by_name(
        *run_concurrently(spark, [partial(read_cells, name) for name in EXPORTS])
    )
