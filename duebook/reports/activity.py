"""Customer activity across the feeds: event timelines, daily counts and app login sessions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.features.outcomes import CommentLabels
from duebook.features.roster import build_roster
from duebook.functions.dates import in_calendar_month, month_days, time_slot
from duebook.functions.keys import KEY
from duebook.operators.columns import drop_null_keys, union_by_name
from duebook.operators.grids import fill_calendar
from duebook.operators.sequences import SkewAwareWindow, explode_numbered_copies
from duebook.operators.skew import find_hot_keys
from duebook.period import DEFAULT_AS_OF
from duebook.sources import feeds
from duebook.sources.outputs import OutputFolder
from duebook.sources.scratch import stage
from duebook.sources.tables import Source, Tables, open_tables

SESSION_GAP_MINUTES = 30


def customer_timeline(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write a numbered event timeline per allocated customer from all five feeds, for case reviews and disputes.

    Roster rows are unioned in as null-timestamp sentinels that sort before each customer's events. The window
    pass that numbers the events also propagates roster membership, which avoids joining all events to the roster.
    """
    tables = open_tables(spark, source)
    order_cols = ["event_at", "feed", "detail", "amount"]
    events_with_roster = union_by_name([_union_events(tables), build_roster(tables)])
    distinct_events = stage(
        events_with_roster.groupBy(KEY, *order_cols).agg(
            F.count("feed").alias("copies")
        )
    )
    running_counts = SkewAwareWindow.by_time(
        [KEY], order_cols, find_hot_keys(distinct_events)
    ).with_preceding(
        distinct_events,
        before=(F.sum, F.col("copies")),
        on_roster=(F.max, F.col("event_at").isNull()),
    )
    (max_copies,) = distinct_events.agg(F.zeroifnull(F.max("copies"))).first()
    timeline = explode_numbered_copies(
        running_counts.filter("on_roster"), [KEY], "event_no", max_copies
    )
    return OutputFolder(spark, output_dir).write_table(
        "customer_timeline", timeline.select(KEY, "event_no", *order_cols)
    )


def month_activity_calendar(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per allocated customer and day of the month, with event counts from all five feeds."""
    tables = feeds.with_month_calls(open_tables(spark, source), as_of)
    calls = feeds.calls(tables).withColumns(
        {"attempts": F.lit(True), "connects": F.col("answered")}
    )
    other_feeds = ("logins", "tickets", "payments", "comments")
    flag_dfs = [
        feeds.FEED_READERS[name](tables).select(KEY, "day", F.lit(True).alias(name))
        for name in other_feeds
    ]
    metric_cols = [*other_feeds, "attempts", "connects"]
    daily = (
        drop_null_keys(
            union_by_name([*flag_dfs, calls.select(KEY, "day", "attempts", "connects")])
        )
        .filter(in_calendar_month(F.col("day"), as_of))
        .groupBy(KEY, F.col("day").alias("activity_day"))
        .agg(*(F.count_if(name).alias(name) for name in metric_cols))
    )
    return fill_calendar(
        build_roster(tables), daily, "activity_day", month_days(F.lit(as_of))
    ).fillna(0, metric_cols)


def login_sessions(
    spark: SparkSession, source: Source, *, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize app logins and flag sessions that started on a day with a payment.

    An inactivity gap longer than ``gap_minutes`` ends a session. Logins in one time bucket of that length
    always share a session, so each bucket is pre-aggregated to one row. This bounds the rows per customer
    by the number of buckets.
    """
    tables = open_tables(spark, source)
    login_buckets = (
        drop_null_keys(feeds.logins(tables), "create_date")
        .groupBy(KEY, time_slot(F.col("create_date"), gap_minutes).alias("slot"))
        .agg(
            F.min("create_date").alias("first"),
            F.max("create_date").alias("last"),
            F.count("*").alias("logins"),
        )
    )
    customer_window = Window.partitionBy(KEY).orderBy("first")
    is_same_session = F.col("first") <= F.lag("last").over(customer_window) + F.lit(
        timedelta(minutes=gap_minutes)
    )
    sessions = (
        login_buckets.withColumn(
            "opens_at", F.when(is_same_session, None).otherwise(F.col("first"))
        )
        .withColumn("session_start", F.max("opens_at").over(customer_window))
        .groupBy(KEY, "session_start")
        .agg(F.max("last").alias("session_end"), F.sum("logins").alias("logins"))
    )
    payment_days = (
        feeds.payments(tables).select(KEY, "day", F.lit(True).alias("paid")).distinct()
    )
    return (
        sessions.withColumn("day", F.col("session_start").cast("date"))
        .join(payment_days, [KEY, "day"], "left")
        .select(*sessions.columns, F.col("paid").isNotNull().alias("paid_same_day"))
    )


def _union_events(tables: Tables) -> DataFrame:
    def to_events(
        df: DataFrame,
        feed: str,
        timestamp_col: str,
        detail_col: str,
        *extra_cols: Column,
    ) -> DataFrame:
        event_at = F.col(timestamp_col).cast("timestamp_ntz").alias("event_at")
        return drop_null_keys(df, timestamp_col).select(
            KEY,
            event_at,
            F.lit(feed).alias("feed"),
            F.col(detail_col).alias("detail"),
            *extra_cols,
        )

    amount = F.col("amt_payment").alias("amount")
    return union_by_name(
        [
            to_events(feeds.logins(tables), "login", "create_date", "source"),
            to_events(feeds.tickets(tables), "ticket", "create_date", "source"),
            to_events(
                feeds.payments(tables), "payment", "day", "presentation_status", amount
            ),
            to_events(
                CommentLabels(tables).with_outcome(feeds.comments(tables)),
                "comment",
                "create_date",
                "outcome",
            ),
            to_events(feeds.calls(tables), "call", "call_at", "disposition"),
        ]
    )
