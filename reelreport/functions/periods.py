"""Report windows and calendar quarters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAILING_DAYS = 90


def timestamp_ntz_literal(value: date | datetime | str) -> Column:
    """Build a TIMESTAMP_NTZ literal. A date is interpreted as midnight at the start of that day.

    The value is cast from a string because ``lit`` would apply the system time zone to a datetime.
    """
    return F.lit(str(value)).cast("timestamp_ntz")


@dataclass(frozen=True)
class ReportWindow:
    """The time range from 00:00 on ``earlier_date`` through 00:00 on ``later_date``.

    Both bounds are inclusive, so only the first instant of the later date is in range. The window
    is empty if either date is missing or the dates are reversed.
    """

    earlier_date: date | None
    later_date: date | None

    @classmethod
    def trailing(
        cls, as_of: date | None = None, days: int = TRAILING_DAYS
    ) -> ReportWindow:
        """Return the ``days``-day window ending at ``as_of`` (default: today, resolved once)."""
        as_of = as_of or date.today()
        return cls(as_of - timedelta(days=days), as_of)

    @property
    def is_empty(self) -> bool:
        return not (
            self.earlier_date
            and self.later_date
            and self.earlier_date <= self.later_date
        )

    def holds(self, column: str = "return_date") -> Column:
        """Return whether the timestamp in ``column`` falls within the window."""
        if self.is_empty:
            return F.lit(False)
        return F.col(column).between(
            timestamp_ntz_literal(self.earlier_date),
            timestamp_ntz_literal(self.later_date),
        )


def trailing_as_of_bounds(
    column: str, days: int = TRAILING_DAYS
) -> tuple[Column, Column]:
    """Return the first and last ``as_of`` dates whose trailing window contains a timestamp.

    A timestamp enters the window at the next midnight, or immediately if it is exactly midnight.
    """
    timestamp = F.col(column)
    day = timestamp.cast("date")
    is_after_midnight = timestamp > day.cast("timestamp_ntz")
    return F.date_add(day, is_after_midnight.cast("int")), F.date_add(day, days)


def truncate_to_quarter(column: str) -> Column:
    """Truncate a timestamp to the first day of its calendar quarter."""
    return F.trunc(F.col(column).cast("date"), "quarter")


def add_quarters(day: date, quarters: int) -> date:
    """Return the first day of the quarter containing ``day``, shifted by ``quarters``."""
    year, quarter = divmod(day.year * 4 + (day.month - 1) // 3 + quarters, 4)
    return date(year, quarter * 3 + 1, 1)
