"""Daily snapshots of month-to-date metrics for each allocated customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.features.calls import get_month_calls
from duebook.features.comments import filter_month_comments
from duebook.features.logins import filter_in_collections, filter_month_logins
from duebook.features.outcomes import CommentLabels, OutcomeRanking
from duebook.features.payments import payment_lines
from duebook.features.roster import build_roster
from duebook.functions.aggregates import TOTAL_TYPE, contactable_label
from duebook.functions.dates import in_month_to_date
from duebook.functions.keys import KEY
from duebook.functions.labels import flag_label
from duebook.operators.columns import union_by_name
from duebook.operators.grids import fill_calendar
from duebook.period import DEFAULT_AS_OF, ONE_DAY, month_start
from duebook.sources.feeds import PAYMENT_DATES
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Source, Tables, open_tables

DAY = "snapshot_day"


def snapshots(tables: Tables, start_date: date, end_date: date) -> DataFrame:
    """Return one row per roster customer and day from ``start_date`` through ``end_date``.

    Both dates must be in the same month. The feeds are read once regardless of the number of days: each row
    is assigned to the first day it contributes to, then cumulative sums are computed per customer.
    """
    if not month_start(end_date) <= start_date <= end_date:
        raise ValueError(
            f"{start_date} to {end_date} is not a range of days within one month"
        )
    contributions = _metric_contributions(tables, end_date).filter(
        F.col("day") <= F.lit(end_date)
    )
    metric_cols = [name for name in contributions.columns if name not in (KEY, "day")]
    daily_totals = contributions.groupBy(
        KEY, F.greatest("day", F.lit(start_date)).alias(DAY)
    ).agg(*(F.sum(name).alias(name) for name in metric_cols))
    cumulative_window = (
        Window.partitionBy(KEY).orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    )
    grid = fill_calendar(
        build_roster(tables),
        daily_totals,
        DAY,
        F.sequence(F.lit(start_date), F.lit(end_date)),
    )
    return grid.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in metric_cols}
    ).select(
        DAY,
        KEY,
        flag_label(F.col("logins") > 0).alias("app_login"),
        F.col("amt_payment").cast(TOTAL_TYPE).alias("sum_paid_this_month"),
        F.col("lines").alias("payment_count_this_month"),
        F.col("comments").alias("mtd_comment_count"),
        F.when(F.col("comments") > 0, contactable_label(F.col("contacts") > 0)).alias(
            "contactable_vs_nc"
        ),
        F.col("attempts").alias("MTD_AI"),
        F.col("connects").alias("MTD_CI"),
    )


def daily_snapshot_backfill(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    first_day: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill daily snapshots of each allocated customer's month-to-date metrics.

    The range runs from ``first_day`` (default: the first of the month) through ``as_of``. The output is
    partitioned by day, and partitions outside that range are left unchanged.
    """
    first_day = first_day or month_start(as_of)
    snapshots_df = snapshots(open_tables(spark, source), first_day, as_of)
    stored_df = OutputFolder(spark, output_dir).write_partitions(
        "daily_snapshots", snapshots_df, DAY
    )
    return stored_df.filter(F.col(DAY).between(first_day, as_of)).select(
        snapshots_df.columns
    )


def master_change_feed(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write day-over-day metric changes, so downstream systems can avoid a full reload of the master.

    There is one row per customer and changed metric, with the old and new values as strings. On the first
    of a month, the changes show the metrics resetting to their initial values.
    """
    tables = open_tables(spark, source)
    yesterday = as_of - ONE_DAY
    date_ranges = (
        [(yesterday, as_of)]
        if as_of.day > 1
        else [(yesterday, yesterday), (as_of, as_of)]
    )
    snapshots_df = union_by_name(
        snapshots(tables, start_date, end_date) for start_date, end_date in date_ranges
    )
    metric_cols = [name for name in snapshots_df.columns if name not in (DAY, KEY)]
    values = F.array(*(F.col(name).cast("string") for name in metric_cols))
    comparison_df = snapshots_df.select(
        KEY,
        DAY,
        F.lit(metric_cols).alias("feature"),
        F.lag(values).over(Window.partitionBy(KEY).orderBy(DAY)).alias("old_value"),
        values.alias("new_value"),
    )
    changes = (
        comparison_df.filter(F.col(DAY) == F.lit(as_of))
        .select(KEY, F.inline(F.arrays_zip("feature", "old_value", "new_value")))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
    return OutputFolder(spark, output_dir).write_day("master_changes", as_of, changes)


def _metric_contributions(tables: Tables, as_of: date) -> DataFrame:
    """Return each feed row's contribution to the month's metrics and the first day it applies."""
    one = F.lit(1)
    first_logins = (
        filter_month_logins(tables["device_login_logs"], as_of)
        .groupBy(KEY)
        .agg(F.min("day").alias("day"))
    )
    paid_on = F.least(
        *(
            F.when(in_month_to_date(F.col(name), as_of), F.col(name))
            for name in PAYMENT_DATES
        )
    )
    comments = CommentLabels(tables).with_sub_disposition(
        filter_month_comments(tables["collection_comment_data"], as_of)
    )
    is_contact = OutcomeRanking.of(tables).is_contact()
    return union_by_name(
        [
            filter_in_collections(first_logins, tables["collection_view"]).withColumn(
                "logins", one
            ),
            payment_lines(tables["payment_rows"]).select(
                KEY, paid_on.alias("day"), "amt_payment", "lines"
            ),
            comments.select(
                KEY,
                "day",
                one.alias("comments"),
                is_contact.cast("int").alias("contacts"),
            ),
            get_month_calls(tables["ivr_calls"], as_of).select(
                KEY,
                "day",
                one.alias("attempts"),
                F.col("answered").cast("int").alias("connects"),
            ),
        ]
    )
