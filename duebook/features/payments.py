"""Per-customer payment features: month-to-date amount and count, and latest payment date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.aggregates import TOTAL_TYPE
from duebook.functions.dates import any_month_to_date, latest_date
from duebook.functions.keys import KEY
from duebook.operators.columns import drop_null_keys
from duebook.operators.joins import align_to_roster
from duebook.sources.feeds import PAYMENT_DATES, typed_payments


def is_current_payment(as_of: date) -> Column:
    """Check whether a payment was made or credited in the month to date. One spanning two months counts in both."""
    return any_month_to_date([F.col(name) for name in PAYMENT_DATES], as_of)


def has_transaction_id() -> Column:
    """Check whether a payment line has a non-empty transaction ID. Never returns null."""
    return F.col("transaction_id").isNotNull() & (F.col("transaction_id") != "")


def later_payment_date() -> Column:
    """Return the later of a payment's two dates."""
    return latest_date(*(F.col(name) for name in PAYMENT_DATES))


def payment_lines(payments: DataFrame) -> DataFrame:
    """Project raw payments to the input schema of :func:`summarise_payments`, with a line count of 1 per row."""
    return drop_null_keys(typed_payments(payments)).select(
        KEY,
        *PAYMENT_DATES,
        "amt_payment",
        F.lit(1).cast("long").alias("lines"),
        later_payment_date().alias("latest"),
    )


def summarise_payments(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute per-customer payment features from individual lines or lines pre-aggregated by their dates."""
    is_current = is_current_payment(as_of)
    return lines.groupBy(KEY).agg(
        F.max("latest").alias("latest_payment_date"),
        F.sum(F.when(is_current, F.col("amt_payment")))
        .cast(TOTAL_TYPE)
        .alias("sum_paid_this_month"),
        F.sum(F.when(is_current, F.col("lines"))).alias("payment_count_this_month"),
    )


def payment_features(
    payments: DataFrame, as_of: date, roster: DataFrame | None = None
) -> DataFrame:
    """Build ``latest_payment_date``, ``sum_paid_this_month`` and ``payment_count_this_month``.

    Duplicate, bounced and negative payments all count. With no month-to-date payments, the sum and
    count are null rather than 0. The latest date covers the full history, including post-dated cheques.
    """
    return align_to_roster(summarise_payments(payment_lines(payments), as_of), roster)
