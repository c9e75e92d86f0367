"""Column expressions for date string parsing and month arithmetic.

Extracts mix time zones and formats, so dates are never parsed as timestamps. A row's month and day
come from the prefix of its date string, and any time zone offset is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_format,
    date_sub,
    floor,
    lit,
    lpad,
    substring,
    trunc,
    when,
)

from stallbook.periods import MONTH_PATTERN, month_range, shift_month


def has_valid_month(col_name: str) -> Column:
    """Check whether the column starts with a valid ``yyyy-MM``. Null input returns null."""
    return col(col_name).rlike(f"^{MONTH_PATTERN}")


def parse_month(col_name: str) -> Column:
    """Extract the ``yyyy-MM`` prefix, returning null if it is invalid."""
    return when(has_valid_month(col_name), substring(col_name, 1, 7))


def parse_date(col_name: str) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix as a date, returning null if it is invalid."""
    matches_format = col(col_name).rlike(f"^{MONTH_PATTERN}-[0-9]{{2}}")
    return when(matches_format, substring(col_name, 1, 10).try_cast("date"))


def year_month_parts(col_name: str) -> tuple[Column, Column]:
    """Return the year and month as integers, both null if the ``yyyy-MM`` prefix is invalid."""
    month = parse_month(col_name)
    return substring(month, 1, 4).cast("int"), substring(month, 6, 2).cast("int")


def within_months(col_name: str, first: str, last: str) -> Column:
    """Check whether the month is between ``first`` and ``last``, inclusive.

    Filters on the raw string so that predicate pushdown can skip Parquet row groups.
    """
    column = col(col_name)
    if len(month_range(first, last)) <= 2:
        return column.startswith(first) | column.startswith(last)
    return (
        (column >= first) & (column < shift_month(last, 1)) & has_valid_month(col_name)
    )


def month_to_index(month: Column | str) -> Column:
    """Convert a valid ``yyyy-MM`` to the number of months since the start of year 0."""
    return (
        substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int") - 1
    )


def index_to_month(month_index: Column) -> Column:
    """Convert a month index to ``yyyy-MM``. Inverse of :func:`month_to_index`."""
    year = floor(month_index / 12).cast("string")
    return concat(year, lit("-"), lpad((month_index % 12 + 1).cast("string"), 2, "0"))


def next_month(month: Column | str) -> Column:
    """Return the month after a valid ``yyyy-MM``, in the same format."""
    return index_to_month(month_to_index(month) + 1)


def reporting_month(run_date: Column | str, cutoff_day: int) -> Column:
    """Return the first day of the reporting month for ``run_date``."""
    return trunc(date_sub(run_date, cutoff_day - 1), "month")


def previous_month(month_start: Column | str) -> Column:
    """Return the first day of the month before ``month_start``."""
    return add_months(month_start, -1)


def month_label(month_start: Column | str) -> tuple[Column, Column]:
    """Return the period ID and month name for display, such as ``20181`` and ``January``."""
    period_id = concat(
        F.year(month_start).cast("string"), F.month(month_start).cast("string")
    )
    return period_id, date_format(month_start, "MMMM")
