"""Next-day dialer lead list: the customers to call and the phone number to use for each."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.features.outcomes import STOP_CALLING, CommentLabels
from duebook.features.promises import build_promise_events
from duebook.features.roster import build_roster
from duebook.functions.dates import after_date, through_date
from duebook.functions.keys import KEY, phone_digits
from duebook.operators.columns import drop_null_keys, drop_nulls
from duebook.operators.joins import attach_features
from duebook.period import DEFAULT_AS_OF, month_start
from duebook.sources import feeds
from duebook.sources.outputs import OutputFolder
from duebook.sources.scratch import stage
from duebook.sources.tables import Source, open_tables

DIAL = "dial"
# Lookback days, including today, in the rolling seven-day window that ends with tomorrow's call.
COOLDOWN_WINDOW_DAYS = 6


def dialer_lead_list(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    limit: int = 7,
) -> DataFrame:
    """Write tomorrow's dialer upload and a table of suppressed allocated customers with the reason for each.

    ``action`` is the first matching rule: ``stop`` after any stop-calling request, ``paid`` after a valid payment
    this month, ``promised`` while a promise to pay is open, ``no_phone``, ``rest`` if another call would exceed the
    weekly ``limit``, otherwise ``dial``. ``phone`` is the last number answered, falling back to the last dialled,
    with ties broken by the lowest value. Records dated after ``as_of`` are ignored.
    """
    tables = open_tables(spark, source)
    started_at = F.col("start_date")
    calls = drop_null_keys(feeds.calls(tables)).filter(through_date(started_at, as_of))
    comments = feeds.comments(tables).filter(through_date(F.col("create_date"), as_of))
    payments = feeds.payments(tables).filter(through_date(F.col("day"), as_of))

    call_age = F.lit(as_of).cast("timestamp_ntz") - started_at
    best_phone = F.min(F.struct(~F.col("answered"), call_age, "phone"))["phone"].alias(
        "phone"
    )
    phones = (
        drop_nulls(
            calls.withColumn("phone", phone_digits(F.col("mobile_number"))), "phone"
        )
        .groupBy(KEY)
        .agg(best_phone)
    )
    recent_calls = calls.filter(
        after_date(started_at, as_of - timedelta(days=COOLDOWN_WINDOW_DAYS))
    )
    attempt_counts = recent_calls.groupBy(KEY).agg(
        F.count_distinct(started_at).alias("tries")
    )
    stop_requests = (
        CommentLabels(tables)
        .with_outcome(comments)
        .filter(F.col("outcome") == STOP_CALLING)
    )
    stop_counts = stop_requests.groupBy(KEY).agg(F.count("*").alias("stops"))
    # A promise not yet due is fulfilled by any payment since, so only the latest promise and payment matter.
    latest_dates = (
        build_promise_events(comments, payments)
        .groupBy(KEY)
        .agg(
            F.max("paid_day").alias("paid_on"),
            F.max(F.when(F.col("due_day") >= F.lit(as_of), F.col("promise_day"))).alias(
                "promised_on"
            ),
        )
    )
    action = (
        F.when(F.col("stops") > 0, "stop")
        .when(F.col("paid_on") >= F.lit(month_start(as_of)), "paid")
        .when(
            F.coalesce(
                F.col("promised_on") > F.col("paid_on"),
                F.col("promised_on").isNotNull(),
            ),
            "promised",
        )
        .when(F.col("phone").isNull(), "no_phone")
        .when(F.col("tries") >= limit, "rest")
        .otherwise(DIAL)
    )
    features = attach_features(
        build_roster(tables), [phones, attempt_counts, stop_counts, latest_dates]
    )
    leads = stage(features.select(KEY, "phone", action.alias("action")))
    outputs = OutputFolder(spark, output_dir)
    outputs.write_csv(
        "dialer_upload", leads.filter(F.col("action") == DIAL).select(KEY, "phone")
    )
    outputs.write_table("held_back_leads", leads.filter(F.col("action") != DIAL))
    return leads
