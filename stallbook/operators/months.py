"""Calendar month filters and two-month reporting periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from stallbook.functions.dates import next_month, within_months


def filter_by_month(
    rows: DataFrame, date_col: str, start_month: str, end_month: str | None = None
) -> DataFrame:
    """Keep rows whose ``date_col`` string is in ``start_month``, through ``end_month`` if given."""
    return rows.filter(within_months(date_col, start_month, end_month or start_month))


def into_two_month_periods(rows: DataFrame, month: str) -> DataFrame:
    """Explode each row into the two reporting months that cover it: its own and the next.

    Adds ``report_month`` and ``is_current``, which is true for the reporting month and false for
    the previous one. Grouping by ``report_month`` then gives every two-month period without a
    self-join. The input should already be aggregated by month.
    """
    periods = array(
        struct(col(month).alias("report_month"), lit(True).alias("is_current")),
        struct(next_month(month).alias("report_month"), lit(False).alias("is_current")),
    )
    return rows.select(*(c for c in rows.columns if c != month), inline(periods))
