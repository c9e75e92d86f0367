"""Calendar arithmetic on job parameters. Months are ``yyyy-MM`` strings."""

from __future__ import annotations

import re
from datetime import date

MONTH_PATTERN = "[1-9][0-9]{3}-(?:0[1-9]|1[0-2])"


def checked_month(month: str) -> str:
    """Validate that ``month`` is in ``yyyy-MM`` format and return it."""
    if not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"not a yyyy-MM month: {month!r}")
    return month


def month_index(month: str) -> int:
    """Return the number of months since the start of year 0; consecutive months differ by one."""
    year, month_number = checked_month(month).split("-")
    return int(year) * 12 + int(month_number) - 1


def shift_month(month: str, offset: int) -> str:
    """Add ``offset`` months to ``month``. The offset may be negative."""
    year, index = divmod(month_index(month) + offset, 12)
    return f"{year:04d}-{index + 1:02d}"


def month_range(start_month: str, end_month: str) -> list[str]:
    """Return all months from ``start_month`` to ``end_month``, inclusive."""
    month_diff = month_index(end_month) - month_index(start_month)
    if month_diff < 0:
        raise ValueError(
            f"the first month, {start_month}, is after the last, {end_month}"
        )
    return [shift_month(start_month, offset) for offset in range(month_diff + 1)]


def date_in_month(month: str, day: int) -> date:
    """Return the date for the given day of ``month``."""
    year, index = divmod(month_index(month), 12)
    return date(year, index + 1, day)


def get_reporting_month(run_date: date, cutoff_day: int) -> str:
    """Return the month of ``run_date``, or the previous month if it is before the cutoff day."""
    return shift_month(run_date.isoformat()[:7], -1 if run_date.day < cutoff_day else 0)
