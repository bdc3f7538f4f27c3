"""Calendar date ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """A range of UTC dates from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"A period cannot start on {self.start} and end on {self.end}"
            )

    @classmethod
    def trailing(cls, end: date, days: int = 365) -> Period:
        """Return the period covering ``end`` and the given number of days before it."""
        return cls(end - timedelta(days=days), end)

    def with_lookback(self, days: int) -> Period:
        """Return a copy with the start date moved back by the given number of days."""
        return Period(self.start - timedelta(days=days), self.end)

    def month_starts(self) -> list[date]:
        """Return the first day of each month that overlaps the period."""
        first, last = (day.year * 12 + day.month - 1 for day in (self.start, self.end))
        return [
            date(month // 12, month % 12 + 1, 1) for month in range(first, last + 1)
        ]
