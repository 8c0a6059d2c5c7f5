"""Match promises to pay (PTP) to the payments that fulfil them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.keys import KEY
from duebook.operators.columns import drop_null_keys, union_by_name
from duebook.sources.feeds import is_valid_payment

PROMISE_COLUMNS = (KEY, "promise_day", "due_day")


def build_promise_events(comments: DataFrame, payments: DataFrame) -> DataFrame:
    """Union promises (``promise_day``, ``due_day``) and valid payments (``paid_day``) without deduplicating.

    A comment counts as a promise if its PTP date is on or after the comment date.
    """
    promises = comments.select(
        KEY,
        F.col("day").alias("promise_day"),
        F.col("ptp_date").cast("date").alias("due_day"),
    )
    valid_payments = payments.filter(is_valid_payment()).select(
        KEY, F.col("day").alias("paid_day")
    )
    return drop_null_keys(
        union_by_name(
            [promises.filter(F.col("due_day") >= F.col("promise_day")), valid_payments]
        )
    )


def with_first_payment(events: DataFrame) -> DataFrame:
    """Return distinct promises with ``first_payment_day`` (on or after the promise) and ``kept`` (paid on time).

    A customer's deduplicated events are bounded by the number of calendar dates, so a single window in
    descending date order is enough and avoids joining promises to payments.
    """
    same_day_or_later = Window.partitionBy(KEY).orderBy(
        F.coalesce("promise_day", "paid_day").desc()
    )
    is_on_time = F.col("first_payment_day") <= F.col("due_day")
    return (
        events.distinct()
        .withColumn("first_payment_day", F.min("paid_day").over(same_day_or_later))
        .filter(F.col("promise_day").isNotNull())
        .select(
            *PROMISE_COLUMNS,
            "first_payment_day",
            F.coalesce(is_on_time, F.lit(False)).alias("kept"),
        )
    )
