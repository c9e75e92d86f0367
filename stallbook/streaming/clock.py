"""An event-time watermark derived from order dates that tolerates mistyped dates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class ClockRule:
    """Thresholds for advancing the watermark. Ignores system time, so replays are deterministic.

    Attributes:
        min_orders: Minimum number of orders dated on or after a day for the watermark to reach it.
        min_percent: The same threshold as a percentage of recent orders, as typos grow with volume.
        not_after: If set, orders dated after this day do not count towards the thresholds.
    """

    min_orders: int = 3
    min_percent: int = 5
    not_after: date | None = None


@dataclass(frozen=True)
class Clock:
    """The watermark date, plus daily order counts carried over from recent low-volume batches."""

    day: date | None = None
    witnesses: Mapping[date, int] = field(default_factory=dict)

    def after(self, batch_counts: Mapping[date, int], policy: ClockRule) -> Clock:
        """Return the next watermark given a batch's daily order counts. It never decreases."""
        valid_counts = {
            day: count
            for day, count in batch_counts.items()
            if day <= (policy.not_after or day)
        }
        daily_counts = Counter(self.witnesses) + Counter(valid_counts)
        volume_threshold = daily_counts.total() * policy.min_percent / 100
        watermark_day, cumulative_count = self.day, 0
        for day in sorted(daily_counts, reverse=True):
            cumulative_count += daily_counts[day]
            if cumulative_count >= max(volume_threshold, policy.min_orders):
                watermark_day = max(day, watermark_day or day)
                break
        return Clock(
            watermark_day,
            dict(daily_counts) if volume_threshold < policy.min_orders else {},
        )
