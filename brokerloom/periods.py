"""Date ranges and report periods used as parameters by most jobs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

EPOCH = date(1970, 1, 1)

# Platform launch date. Customer exports always start here, so that every fact row has a matching customer.
LAUNCH_DAY = date(2024, 8, 1)

# Days covered by one download of each report.
CHUNK_DAYS = {"users": 30, "deposits": 5, "trades": 5}


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. It is empty if ``last`` is before ``first``."""

    first: date
    last: date

    @property
    def length(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def dates(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(self.length)]

    def months(self) -> list[str]:
        """Return the ``YYYY-MM`` labels of the months that overlap the range."""
        return sorted({f"{day:%Y-%m}" for day in self.dates()})


# A date range or a collection of individual dates, in which None selects rows with a null timestamp.
DateSelection = DayRange | Collection[date | None]


@dataclass(frozen=True)
class Period:
    """An inclusive time interval from ``start`` to ``end``, as naive UTC datetimes."""

    start: datetime
    end: datetime

    @classmethod
    def between(cls, first: date, last: date, whole_last_day: bool = False) -> Period:
        """Build a period that ends at the start of ``last``, like SQL ``BETWEEN``, unless ``whole_last_day`` is set."""
        return cls(
            datetime.combine(first, time.min),
            datetime.combine(last, time.max if whole_last_day else time.min),
        )

    @property
    def days(self) -> DayRange:
        return DayRange(self.start.date(), self.end.date())
