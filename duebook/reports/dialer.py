"""Automated dialer reports: volumes, campaigns, timing, retries, unreachable numbers, load and outages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.features.calls import call_count_aggregates, get_month_calls
from duebook.features.roster import build_roster
from duebook.functions.aggregates import total
from duebook.functions.dates import month_days, truncate_to_month, time_slot
from duebook.functions.keys import KEY, phone_digits
from duebook.functions.labels import label_or
from duebook.operators.columns import drop_null_keys, drop_nulls, union_by_name
from duebook.operators.grids import build_spine
from duebook.operators.joins import align_to_roster
from duebook.operators.sequences import SkewAwareWindow, day_window
from duebook.operators.skew import find_hot_keys
from duebook.period import DEFAULT_AS_OF
from duebook.sources import feeds
from duebook.sources.tables import Source, open_tables

# Attempt numbers at or above this value are grouped into one bucket.
MAX_ATTEMPT_NUMBER = 10
BASELINE_DAYS = 14


def daily_call_counts(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the month's attempts and connects per customer and day, using each call's available timestamp."""
    calls = get_month_calls(open_tables(spark, source)["ivr_calls"], as_of, "row")
    return calls.groupBy(KEY, F.col("day").alias("call_day")).agg(
        *call_count_aggregates()
    )


def call_date_mode_gap(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """For each day of the month, count the attempts and customers missed by dating calls by answer time only."""
    customer_counts = (
        drop_null_keys(
            feeds.calls(feeds.with_month_calls(open_tables(spark, source), as_of))
        )
        .groupBy("day", KEY)
        .agg(F.count("*").alias("calls"), F.count("answer_date").alias("reported"))
    )
    return (
        union_by_name(
            [customer_counts, build_spine(spark, "day", month_days(F.lit(as_of)))]
        )
        .groupBy(F.col("day").alias("call_day"))
        .agg(
            total("calls").alias("attempts"),
            total("reported").alias("reported_attempts"),
            (total("calls") - total("reported")).alias("lost_attempts"),
            F.count_if(F.col("reported") == 0).alias("lost_customers"),
        )
    )


def campaign_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare campaigns per month on reach, connect rate, key presses and cost."""
    customer_totals = (
        drop_nulls(feeds.calls(open_tables(spark, source)), "day")
        .groupBy(
            truncate_to_month(F.col("day")).alias("call_month"),
            label_or("campaign_name"),
            KEY,
        )
        .agg(
            *call_count_aggregates(),
            F.count_if(F.col("digits_pressed") != "").alias("key_presses"),
            F.sum("credits_used").alias("credits_used"),
            F.sum("bill_seconds").alias("bill_seconds"),
        )
    )
    return customer_totals.groupBy("call_month", "campaign_name").agg(
        *(total(name).alias(name) for name in ("attempts", "connects", "key_presses")),
        F.count(KEY).alias("customers_called"),
        F.count(F.when(F.col("connects") > 0, F.col(KEY))).alias("customers_reached"),
        *(total(name).alias(name) for name in ("credits_used", "bill_seconds")),
        (total("connects") / total("attempts")).alias("connect_rate"),
        F.try_divide(total("credits_used"), total("connects")).alias(
            "credits_per_connect"
        ),
    )


def best_time_to_call(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hour of day with the most answered calls for each allocated customer.

    Ties are broken by fewest attempts, then earliest hour. The best hour is null if no call was answered.
    """
    tables = open_tables(spark, source)
    best_hours = (
        drop_null_keys(feeds.calls(tables), "start_date")
        .groupBy(KEY, F.hour("start_date").alias("hour"))
        .agg(*call_count_aggregates())
        .filter(F.col("connects") > 0)
        .groupBy(KEY)
        .agg(
            F.min(F.struct(-F.col("connects"), "attempts", "hour", "connects")).alias(
                "best"
            )
        )
    )
    return align_to_roster(best_hours, build_roster(tables)).select(
        KEY,
        F.col("best.hour").alias("best_hour"),
        F.col("best.attempts").alias("hour_attempts"),
        F.col("best.connects").alias("hour_connects"),
    )


def retry_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the connect rate by attempt number within the day and by the previous attempt's result.

    A customer's calls with the same start timestamp count as one attempt, which is answered if any of them is.
    """
    calls = drop_null_keys(feeds.calls(open_tables(spark, source)), "start_date")
    unanswered_result = F.coalesce(F.max(F.upper("disposition")), F.lit("UNKNOWN"))
    attempts = (
        calls.groupBy(KEY, "start_date")
        .agg(
            F.when(F.bool_or("answered"), "ANSWERED")
            .otherwise(unanswered_result)
            .alias("result")
        )
        .withColumn("day", F.col("start_date").cast("date"))
    )
    sequenced_attempts = SkewAwareWindow.by_time(
        [KEY, "day"], ["start_date"], find_hot_keys(calls)
    ).with_preceding(
        attempts,
        earlier=(F.sum, F.lit(1)),
        previous=(F.max, F.struct("start_date", "result")),
    )
    connects = F.count_if(F.col("result") == "ANSWERED")
    return sequenced_attempts.groupBy(
        F.least(F.zeroifnull("earlier") + 1, F.lit(MAX_ATTEMPT_NUMBER))
        .cast("int")
        .alias("try_no"),
        F.coalesce("previous.result", F.lit("FIRST")).alias("previous_result"),
    ).agg(
        F.count("*").alias("tries"),
        connects.alias("connects"),
        (connects / F.count("*")).alias("connect_rate"),
    )


def unanswered_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the longest and current unanswered streaks per customer and phone, to identify unreachable numbers."""
    calls = drop_null_keys(feeds.calls(open_tables(spark, source)), "start_date")
    attempts = (
        drop_nulls(
            calls.withColumn("phone", phone_digits(F.col("mobile_number"))), "phone"
        )
        .groupBy(KEY, "phone", "start_date")
        .agg(F.when(F.bool_or("answered"), F.col("start_date")).alias("answered_at"))
    )
    # Each streak is keyed by the time of the answered attempt that starts it, or null before the first answer.
    streaks = (
        SkewAwareWindow.by_time([KEY, "phone"], ["start_date"], find_hot_keys(calls))
        .with_preceding(attempts, answered_before=(F.max, F.col("answered_at")))
        .groupBy(
            KEY,
            "phone",
            F.coalesce("answered_at", "answered_before").alias("opened_at"),
        )
        .agg(
            F.count("*").alias("tries"),
            F.count_if(F.col("answered_at").isNull()).alias("misses"),
        )
    )
    return streaks.groupBy(KEY, "phone").agg(
        F.sum("tries").alias("tries"),
        F.max("misses").alias("longest_streak"),
        F.coalesce(F.max_by("misses", "opened_at"), F.max("misses")).alias(
            "current_streak"
        ),
        F.max("opened_at").alias("last_answered_at"),
    )


def dialer_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return peak concurrent calls per dialer node and day, and when the peak was first reached.

    Concurrency is a running sum of +1 per call start and -1 per call end. There are few nodes and all are
    hot keys, so every node's window partition is split into 15-minute buckets.
    """
    calls = drop_nulls(feeds.calls(open_tables(spark, source)), "slave_id")
    boundary_events = F.array(
        F.struct(F.col("start_date").alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col("end_date").alias("moment"), F.lit(-1).alias("step")),
    )
    load_deltas = (
        calls.filter(F.col("end_date") > F.col("start_date"))
        .select("slave_id", F.inline(boundary_events))
        .groupBy("slave_id", "moment")
        .agg(
            F.count_if(F.col("step") > 0).alias("starts"), F.sum("step").alias("change")
        )
    )
    node_window = SkewAwareWindow(
        ["slave_id"],
        ["moment"],
        slices=time_slot(F.col("moment"), 15),
        split=F.lit(True),
    )
    concurrent_calls = F.zeroifnull("before") + F.col("change")
    load_levels = (
        node_window.with_preceding(load_deltas, before=(F.sum, F.col("change")))
        .filter(F.col("starts") > 0)
        .groupBy(
            "slave_id",
            F.col("moment").cast("date").alias("start_day"),
            concurrent_calls.alias("load"),
        )
        .agg(F.sum("starts").alias("starts"), F.min("moment").alias("first_at"))
    )
    return load_levels.groupBy("slave_id", "start_day").agg(
        F.sum("starts").alias("calls_started"),
        F.max("load").alias("peak_calls"),
        F.max_by("first_at", "load").alias("peak_at"),
    )


def connect_rate_drops(spark: SparkSession, source: Source) -> DataFrame:
    """Detect outages by flagging days when an operator's connect rate is below half its prior 14-day baseline."""
    daily_counts = (
        drop_nulls(feeds.calls(open_tables(spark, source)), "operator", "day")
        .groupBy("operator", F.col("day").alias("call_day"))
        .agg(*call_count_aggregates())
    )
    baseline_window = day_window(["operator"], "call_day", -BASELINE_DAYS, -1)
    rates = daily_counts.select(
        "operator",
        "call_day",
        "attempts",
        (F.col("connects") / F.col("attempts")).alias("connect_rate"),
        (
            F.sum("connects").over(baseline_window)
            / F.sum("attempts").over(baseline_window)
        ).alias("baseline_rate"),
    )
    return rates.withColumn(
        "is_drop",
        F.coalesce(F.col("connect_rate") < F.col("baseline_rate") / 2, F.lit(False)),
    )
