"""Date ranges and the default reporting calendar."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from channelbook.errors import InputError

WEEK = 7


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise InputError(
                f"The period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def whole_months(cls, start: date, end: date) -> Period:
        """Return the period from the first day of ``start``'s month to the last day of ``end``'s."""
        return cls(start.replace(day=1), month_end(end))

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days + 1

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the period."""
        month_starts = [self.start.replace(day=1)]
        while month_end(month_starts[-1]) < self.end:
            month_starts.append(month_end(month_starts[-1]) + timedelta(days=1))
        return month_starts

    def widened(self, before: int = 0, after: int = 0) -> Period:
        """Return the period extended by the given number of days at each end."""
        return Period(
            self.start - timedelta(days=before), self.end + timedelta(days=after)
        )


# The half year being reported, up to the last day with complete sales.
REPORT_PERIOD = Period(date(2023, 7, 1), date(2023, 12, 20))

# Days from the end of the report period to the end of the half year.
FORECAST_HORIZON = 11

# The months covered by the order history.
HISTORY_PERIOD = Period(date(2023, 5, 1), date(2023, 12, 31))

# Complete months with enough prior history to backtest a month-end forecast.
BACKTEST_PERIOD = Period(date(2023, 7, 1), date(2023, 11, 30))

# Dates of the mid-month meetings in the half year.
OUTLOOK_DAYS = tuple(
    month.replace(day=day) for month in REPORT_PERIOD.months() for day in (10, 20)
)
