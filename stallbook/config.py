"""Configuration for a reporting run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from stallbook.periods import get_reporting_month, shift_month

# Product statuses that mean the product went online, even if it was later removed or sold.
LISTED_STATUSES = (
    "accepted",
    "published",
    "awaiting_crop",
    "removed",
    "removed_by_seller",
    "sold_out",
)

# Line statuses that count as a sale when the order is paid.
NET_LINE_STATUSES = (
    "TRANSFER_PROCESSED",
    "TRANSFER_REQUESTED",
    "SHIPPED",
    "CONFIRMED",
    "DELIVERED",
    "NEW",
    "PENDING",
    "ABORTED",
)

PAID = "paid"


@dataclass(frozen=True)
class ReportConfig:
    """Settings that define the scope and strictness of a reporting run.

    Attributes:
        run_date: Determines the reporting month. Rows dated after it are not filtered out.
        managers: The account managers whose shops are reported, in display order.
        cutoff_day: The day on which reporting switches to the current month. Earlier runs
            still report the previous month, to include its late-arriving orders.
        listed_statuses: The product statuses that count as a listing.
        net_line_statuses: The line statuses that count as a sale when the order is paid.
        strict: Fail on invalid input instead of quarantining it and continuing.
    """

    run_date: date
    managers: tuple[str, ...]
    cutoff_day: int = 5
    listed_statuses: tuple[str, ...] = LISTED_STATUSES
    net_line_statuses: tuple[str, ...] = NET_LINE_STATUSES
    strict: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.cutoff_day <= 28:
            raise ValueError(
                f"cutoff_day must be a day that every month has: {self.cutoff_day}"
            )
        for setting in ("managers", "listed_statuses", "net_line_statuses"):
            values = getattr(self, setting)
            if isinstance(values, str) or not values or len(set(values)) < len(values):
                raise ValueError(
                    f"{setting} must list one or more distinct values: {values!r}"
                )

    @property
    def month(self) -> str:
        """The reporting month, as ``yyyy-MM``."""
        return get_reporting_month(self.run_date, self.cutoff_day)

    @property
    def previous_month(self) -> str:
        """The calendar month before the reporting month."""
        return shift_month(self.month, -1)

    @property
    def period(self) -> tuple[str, str]:
        """The two-month window for recent activity, as ``(previous_month, month)``."""
        return self.previous_month, self.month


# Used by the named queries when the caller passes no config.
DEFAULT_CONFIG = ReportConfig(run_date=date(2018, 2, 4), managers=("Ada", "Zoé", "Ben"))
