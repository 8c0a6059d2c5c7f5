"""Automated call attempts (AI) and connects (CI) per customer and day of the month."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.errors import MissingColumnError
from duebook.functions.dates import first_in_calendar_month
from duebook.functions.keys import KEY
from duebook.functions.labels import is_answered
from duebook.operators.columns import drop_null_keys, with_optional_columns
from duebook.operators.joins import align_to_roster
from duebook.period import days_of_month
from duebook.sources.feeds import CALL_TIMES, typed_calls
from duebook.sources.scratch import stage

DateMode = Literal["column", "row"]
# Maps each measure to the dates to include as pivot columns.
DayColumns = Mapping[str, Sequence[date]]

MEASURES = ("AI", "CI")
_DAY_COLUMN = re.compile(r"\d{4}-\d{2}-\d{2}_(AI|CI)")


def get_event_date_candidates(
    calls: DataFrame, mode: DateMode = "column"
) -> list[Column]:
    """Return the timestamp columns to coalesce into a call's event date, in priority order.

    ``column`` mode uses only the first of answer, start and end time present in the schema, so a null
    in that column leaves the call undated. ``row`` mode falls back to the next column for each row.
    """
    if mode not in ("column", "row"):
        raise ValueError(f"unknown date mode {mode!r}")
    available_cols = [name for name in CALL_TIMES if name in calls.columns]
    if not available_cols:
        raise MissingColumnError(
            f"the call feed has none of the time columns {list(CALL_TIMES)}"
        )
    return [
        F.col(name)
        for name in (available_cols[:1] if mode == "column" else available_cols)
    ]


def get_month_calls(
    calls: DataFrame, as_of: date, mode: DateMode = "column"
) -> DataFrame:
    """Return the customer ID, ``day`` and ``answered`` flag for calls in ``as_of``'s month, dropping null IDs."""
    feed = with_optional_columns(typed_calls(calls), {"disposition": "string"})
    timestamps = get_event_date_candidates(feed, mode)
    month_calls = drop_null_keys(
        feed.filter(first_in_calendar_month(timestamps, as_of))
    )
    day = F.coalesce(*timestamps).cast("date")
    return month_calls.select(
        KEY, day.alias("day"), is_answered(F.col("disposition")).alias("answered")
    )


def call_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``attempts`` and ``connects``."""
    return [F.count("*").alias("attempts"), F.count_if("answered").alias("connects")]


def collect_observed_days(daily_counts: DataFrame, has_disposition: bool) -> DayColumns:
    """The days with any attempt and the days with any connect, on or off the roster: 31 rows at most."""
    days = sorted(
        daily_counts.groupBy("day").agg(F.bool_or(F.col("connects") > 0)).collect()
    )
    return {
        "AI": [day for day, _ in days],
        "CI": [day for day, answered in days if answered or not has_disposition],
    }


def row_total(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the columns, treating nulls as 0."""
    # Use an array aggregate: chaining a month of additions generates code too large for the JVM to compile.
    return F.aggregate(
        F.array(*columns),
        F.lit(0).cast("long"),
        lambda acc, value: acc + F.zeroifnull(value),
    )


def pivot_daily(
    daily_counts: DataFrame, as_of: date, days: DayColumns, has_disposition: bool = True
) -> DataFrame:
    """Pivot daily counts into ``<day>_AI`` columns, then ``<day>_CI`` columns, then monthly totals.

    Days without calls are 0, except that daily connects are null for customers who never answered.
    """
    month_dates = days_of_month(as_of)
    # Repartition by customer before pivoting to shuffle the narrow rows instead of the wide ones.
    pivoted = (
        daily_counts.repartition(KEY)
        .groupBy(KEY)
        .pivot("day", month_dates)
        .agg(F.sum("attempts").alias("AI"), F.sum("connects").alias("CI"))
        .withColumns(
            {
                f"MTD_{measure}": row_total(f"{day}_{measure}" for day in month_dates)
                for measure in MEASURES
            }
        )
    )
    fill_conditions = {"AI": "true", "CI": "MTD_CI > 0" if has_disposition else "true"}
    day_exprs = [
        f"IF({fill_conditions[measure]}, coalesce(`{day}_{measure}`, 0), NULL) AS `{day}_{measure}`"
        for measure in MEASURES
        for day in sorted(days[measure])
    ]
    return pivoted.selectExpr(KEY, *day_exprs, "MTD_AI", "MTD_CI")


def ivr_features(
    calls: DataFrame,
    as_of: date,
    roster: DataFrame | None = None,
    date_mode: DateMode = "column",
    days: DayColumns | None = None,
) -> DataFrame:
    """Build daily call count columns and monthly totals, all null for customers with no qualifying calls.

    Only observed days get a column. The daily counts are staged to find those days without scanning the
    feed twice; pass ``days`` to set the columns explicitly. A feed without dispositions has 0 connects.
    """
    has_disposition = "disposition" in calls.columns
    daily_counts = (
        get_month_calls(calls, as_of, date_mode)
        .groupBy(KEY, "day")
        .agg(*call_count_aggregates())
    )
    if days is None:
        daily_counts = stage(daily_counts)
        days = collect_observed_days(daily_counts, has_disposition)
    return align_to_roster(
        pivot_daily(daily_counts, as_of, days, has_disposition), roster
    )


def compute_call_totals(
    calls: DataFrame, as_of: date, roster: DataFrame | None = None
) -> DataFrame:
    """Compute only the ``MTD_AI`` and ``MTD_CI`` columns of :func:`ivr_features`, using a single shuffle."""
    totals = get_month_calls(calls, as_of).groupBy(KEY).agg(*call_count_aggregates())
    return align_to_roster(totals.toDF(KEY, "MTD_AI", "MTD_CI"), roster)


def drop_day_columns(df: DataFrame) -> DataFrame:
    """Drop the per-day columns from a call feature table or master table."""
    return df.drop(*filter(_DAY_COLUMN.fullmatch, df.columns))


def with_day_arrays(df: DataFrame, as_of: date) -> DataFrame:
    """Pack a call or master table's per-day columns into ``daily_ai`` and ``daily_ci`` for a fixed schema.

    Each array has one element per day of the month, null where the input has no column for that day.
    """
    existing_cols = set(df.columns)

    def build_day_array(measure: str) -> Column:
        names = (f"{day}_{measure}" for day in days_of_month(as_of))
        elements = ", ".join(
            f"`{name}`" if name in existing_cols else "NULL" for name in names
        )
        return (
            F.expr(f"array({elements})")
            .cast("array<bigint>")
            .alias(f"daily_{measure.lower()}")
        )

    total_cols = ["MTD_AI", "MTD_CI"]
    base_cols = [
        name for name in drop_day_columns(df).columns if name not in total_cols
    ]
    return df.select(
        *base_cols, build_day_array("AI"), build_day_array("CI"), *total_cols
    )
