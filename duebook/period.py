"""Reporting date and calendar helpers.

Jobs never read the system clock. Each takes its reporting date as ``as_of``, so that runs are reproducible.
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta

# Default reporting date for jobs called from Python.
DEFAULT_AS_OF = date(2025, 9, 18)

ONE_DAY = timedelta(days=1)


def month_start(day: date) -> date:
    """Return the first day of the month containing ``day``."""
    return day.replace(day=1)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def days_of_month(day: date) -> list[date]:
    """Return all dates in the month containing ``day``, in order."""
    return [
        day.replace(day=day_number) for day_number in range(1, month_end(day).day + 1)
    ]
