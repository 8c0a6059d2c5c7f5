"""Conduct reports: call frequency breaches, ignored stop-calling requests, missed callbacks and complaints."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.features.outcomes import STOP_CALLING, CommentLabels
from duebook.functions.aggregates import total
from duebook.functions.dates import through_date
from duebook.functions.keys import KEY
from duebook.operators.columns import drop_null_keys, union_by_name
from duebook.operators.sequences import SkewAwareWindow, day_window
from duebook.operators.skew import find_hot_keys, salted_join
from duebook.period import DEFAULT_AS_OF
from duebook.sources import feeds
from duebook.sources.tables import Source, open_tables

WEEKLY_CALL_LIMIT = 7
COMPLAINT_WINDOW = timedelta(hours=48)


def call_frequency_breaches(
    spark: SparkSession, source: Source, *, limit: int = WEEKLY_CALL_LIMIT
) -> DataFrame:
    """Return the call days on which a customer's rolling seven-day call count exceeds ``limit``.

    A customer's calls are deduplicated by start timestamp.
    """
    daily_counts = (
        drop_null_keys(feeds.calls(open_tables(spark, source)), "start_date")
        .groupBy(KEY, F.col("start_date").cast("date").alias("call_day"))
        .agg(F.count_distinct("start_date").alias("calls_that_day"))
    )
    rolling_count = F.sum("calls_that_day").over(day_window([KEY], "call_day", -6, 0))
    return daily_counts.withColumn("calls_in_7_days", rolling_count).filter(
        F.col("calls_in_7_days") > limit
    )


def stop_calling_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers dialled after their first stop-calling request, which is treated as permanent."""
    tables = open_tables(spark, source)
    stop_requests = (
        CommentLabels(tables)
        .with_outcome(drop_null_keys(feeds.comments(tables), "create_date"))
        .filter(F.col("outcome") == STOP_CALLING)
        .groupBy(KEY)
        .agg(F.min("create_date").alias("stop_at"))
    )
    calls = drop_null_keys(feeds.calls(tables), "start_date").select(KEY, "start_date")
    breaches = salted_join(calls, stop_requests, [KEY]).filter(
        F.col("start_date") > F.col("stop_at")
    )
    return breaches.groupBy(KEY, "stop_at").agg(
        F.count_distinct("start_date").alias("calls_after"),
        F.min("start_date").alias("first_call_at"),
        F.max("start_date").alias("last_call_at"),
    )


def missed_callbacks(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return missed callbacks due before ``as_of``, with the time of the customer's next comment.

    Any comment made on the scheduled day and after the request counts as the callback.
    """
    comments = drop_null_keys(feeds.comments(open_tables(spark, source)))
    comments = comments.filter(through_date(F.col("create_date"), as_of))
    callback_at = F.col("callback_date")
    requests = comments.filter(
        (callback_at > F.col("create_date")) & (callback_at < F.lit(as_of))
    ).select(
        KEY,
        F.col("create_date").alias("requested_at"),
        callback_at,
        callback_at.cast("date").alias("day"),
    )
    later_days_window = (
        Window.partitionBy(KEY)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    callback_days = (
        union_by_name(
            [comments.select(KEY, "day", "create_date"), requests.drop("requested_at")]
        )
        .groupBy(KEY, "day")
        .agg(
            F.min("create_date").alias("first_at"),
            F.max("create_date").alias("last_at"),
            F.count(callback_at).alias("requests"),
        )
        .withColumn("next_comment_at", F.min("first_at").over(later_days_window))
        .filter(F.col("requests") > 0)
    )
    return (
        salted_join(requests, callback_days, [KEY, "day"])
        .filter(F.col("last_at").isNull() | (F.col("last_at") <= F.col("requested_at")))
        .select(KEY, "requested_at", callback_at, "next_comment_at")
        .distinct()
    )


def tickets_after_calls(spark: SparkSession, source: Source) -> DataFrame:
    """Return tickets raised within 48 hours after automated calls, with the call count and last call time.

    To avoid a range join between tickets and calls, each ticket's count is the difference between the
    customer's running call counts at the end and the start of its lookback window.
    """
    tables = open_tables(spark, source)
    created_at = F.col("create_date")
    window_bounds = F.array(
        F.struct(created_at.alias("moment"), F.lit(1).alias("sign")),
        F.struct(
            (created_at - F.lit(COMPLAINT_WINDOW)).alias("moment"),
            F.lit(-1).alias("sign"),
        ),
    )
    boundary_events = drop_null_keys(feeds.tickets(tables), "create_date").select(
        KEY, F.inline(window_bounds)
    )
    calls = drop_null_keys(feeds.calls(tables), "start_date").select(
        KEY,
        F.col("start_date").alias("moment"),
        F.lit(1).alias("calls"),
        F.col("answered").cast("int"),
    )
    events = union_by_name([boundary_events, calls])
    counts_by_timestamp = events.groupBy(KEY, "moment", "sign").agg(
        F.sum("calls").alias("calls"), F.sum("answered").alias("connects")
    )
    # Boundary rows have null `calls`, so they sort before calls with the same timestamp and exclude them.
    running_counts = SkewAwareWindow.by_time(
        [KEY], ["moment", "calls"], find_hot_keys(events)
    ).with_preceding(
        counts_by_timestamp,
        calls_before=(F.sum, F.col("calls")),
        connects_before=(F.sum, F.col("connects")),
        last_call_at=(F.max, F.when(F.col("calls").isNotNull(), F.col("moment"))),
    )
    sign = F.col("sign")

    def count_in_window(running_count_col: str) -> Column:
        return total(sign * F.col(running_count_col))

    ticket_at = F.when(sign > 0, F.col("moment")).otherwise(
        F.col("moment") + F.lit(COMPLAINT_WINDOW)
    )
    return (
        running_counts.filter(sign.isNotNull())
        .groupBy(KEY, ticket_at.alias("ticket_at"))
        .agg(
            count_in_window("calls_before").alias("prior_calls"),
            count_in_window("connects_before").alias("prior_connects"),
            F.max("last_call_at").alias("last_call_at"),
        )
        .filter(F.col("prior_calls") > 0)
    )
