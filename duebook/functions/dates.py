"""Reporting period predicates and date arithmetic.

Predicates compare the raw column with literals, so they can be pushed down to Parquet and JDBC scans.
They accept both dates and timestamps and do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.period import ONE_DAY, month_end, month_start

# Recency buckets as (maximum age in calendar months, label), and the label for anything older.
RECENCY_BUCKETS = (
    (1, "<=1 month"),
    (3, "1-3 months"),
    (6, "3-6 months"),
    (12, "6-12 months"),
)
OLDEST_BUCKET = ">12 months"
# Sentinel month difference for null dates, which places them in the oldest bucket.
UNKNOWN_MONTHS = 1_000_000


def after_date(timestamp: Column, cutoff: date) -> Column:
    """Check whether the date is strictly after ``cutoff``."""
    return timestamp >= F.lit(cutoff + ONE_DAY)


def through_date(timestamp: Column, end_date: date) -> Column:
    """Check whether the date is on or before ``end_date``."""
    return timestamp < F.lit(end_date + ONE_DAY)


def between_days(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Check whether the date is between ``start_date`` and ``end_date``, inclusive."""
    return (timestamp >= F.lit(start_date)) & through_date(timestamp, end_date)


def in_calendar_month(timestamp: Column, as_of: date) -> Column:
    """Check whether the date is in ``as_of``'s month, including days after ``as_of``."""
    return between_days(timestamp, month_start(as_of), month_end(as_of))


def first_in_calendar_month(timestamps: Sequence[Column], as_of: date) -> Column:
    """Check whether the first non-null timestamp is in ``as_of``'s month.

    ``any_in_month`` is logically redundant, but unlike the coalesce check it supports predicate pushdown.
    """
    any_in_month = reduce(
        or_, (in_calendar_month(timestamp, as_of) for timestamp in timestamps)
    )
    return any_in_month & in_calendar_month(F.coalesce(*timestamps), as_of)


def in_month_to_date(timestamp: Column, as_of: date) -> Column:
    """Check whether the date is between the start of the month and ``as_of``, inclusive."""
    return between_days(timestamp, month_start(as_of), as_of)


def any_month_to_date(timestamps: Sequence[Column], as_of: date) -> Column:
    """Check whether any date is in the month to date. Never returns null; null dates count as out of range."""
    any_in_range = reduce(
        or_,
        (in_month_to_date(timestamp, as_of) for timestamp in timestamps),
        F.lit(False),
    )
    return F.coalesce(any_in_range, F.lit(False))


def on_previous_day(timestamp: Column, as_of: date) -> Column:
    """Check whether the date is the day before ``as_of``."""
    return between_days(timestamp, as_of - ONE_DAY, as_of - ONE_DAY)


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_bounds(timestamp: Column) -> tuple[Column, Column]:
    """Return the first day of the month and the first day of the next month."""
    start = truncate_to_month(timestamp)
    return start, F.add_months(start, 1)


def month_days(timestamp: Column) -> Column:
    """Return an array of all dates in the month."""
    start, next_month_start = month_bounds(timestamp)
    return F.sequence(start, F.date_sub(next_month_start, 1))


def calendar_months_apart(left: Column, right: Column) -> Column:
    """Return the absolute difference in calendar months. For example, 31 January to 1 March is 2."""
    month_diff = (F.year(right) - F.year(left)) * 12 + F.month(right) - F.month(left)
    return F.coalesce(F.abs(month_diff), F.lit(UNKNOWN_MONTHS))


def recency_bucket(
    months: Column,
    buckets: Sequence[tuple[int, str]] = RECENCY_BUCKETS,
    oldest_label: str = OLDEST_BUCKET,
) -> Column:
    """Return the label of the first bucket whose upper bound is at least ``months``, otherwise ``oldest_label``."""
    return F.coalesce(
        *(F.when(months <= limit, label) for limit, label in buckets),
        F.lit(oldest_label),
    )


def latest_date(*dates: Column) -> Column:
    """Return the row-wise maximum of any number of date columns, ignoring nulls."""
    null_date = F.lit(None).cast("date")
    return F.greatest(*dates, null_date) if dates else null_date


def time_slot(timestamp: Column, minutes: int) -> Column:
    """Return the index of the ``minutes``-long bucket containing the timestamp. Indexes increase with time."""
    epoch_day = F.unix_date(timestamp.cast("date")).cast("long")
    return F.floor(
        (epoch_day * 1440 + F.hour(timestamp) * 60 + F.minute(timestamp)) / minutes
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds as an exact decimal, so that sums do not depend on row order."""
    return (end - start).cast("decimal(18,6)")
