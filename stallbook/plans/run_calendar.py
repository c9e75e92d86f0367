"""Mapping from run dates to reporting months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth

from stallbook.functions.dates import (
    parse_date,
    month_label,
    previous_month,
    reporting_month,
)
from stallbook.operators.keys import where_filled


def reporting_calendar(order_lines: DataFrame, cutoff_day: int) -> DataFrame:
    """Return the reporting period and its labels for each date with an order line of any status."""
    run_dates = where_filled(
        order_lines.select(parse_date("ordered_at").alias("run_date")), "run_date"
    )
    month = reporting_month("run_date", cutoff_day)
    period_id, period_title = month_label(month)
    return run_dates.distinct().select(
        "run_date",
        month.alias("report_month"),
        previous_month(month).alias("previous_month"),
        period_id.alias("period_id"),
        period_title.alias("period_title"),
        (dayofmonth("run_date") == cutoff_day).alias("opens_month"),
    )
