"""Standardise the five activity feeds with a normalised string ``customer_id``, typed values and a ``day`` column.

Each function takes a raw table, batch or streaming, and adds or casts columns. Rows are filtered only where the
function name says so, and column pruning still applies to the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from duebook.functions.dates import first_in_calendar_month
from duebook.functions.keys import KEY
from duebook.functions.labels import has_status, is_answered
from duebook.functions.parsing import (
    AMOUNT_TYPE,
    parse_amount,
    parse_date,
    parse_integer,
    parse_timestamp,
)
from duebook.operators.columns import clean_key, require_columns, with_optional_columns
from duebook.sources.tables import Tables

# Feed name -> source table.
TABLES = {
    "logins": "device_login_logs",
    "tickets": "ts_tickets",
    "payments": "payment_rows",
    "comments": "collection_comment_data",
    "calls": "ivr_calls",
}
# Call timestamp columns, in order of precedence for deriving the event time.
CALL_TIMES = ("answer_date", "start_date", "end_date")
CALL_COUNTERS = ("attempt_num", "call_duration", "bill_seconds", "credits_used")
PAYMENT_DATES = ("create_date", "received_date")

_PARSERS = {
    "timestamp_ntz": parse_timestamp,
    "date": parse_date,
    "int": parse_integer,
    AMOUNT_TYPE: parse_amount,
}


def _cast_columns(
    rows: DataFrame, feed_name: str, column_types: dict[str, str], key: str = KEY
) -> DataFrame:
    """Normalise the customer ID and parse or cast the columns in ``column_types``, skipping any that are missing."""
    require_columns(rows, feed_name, key=key)
    converted = {KEY: clean_key(rows, key)}
    for field in rows.schema:
        if target_type := column_types.get(field.name):
            raw = F.col(field.name)
            is_string = isinstance(field.dataType, StringType)
            converted[field.name] = (
                _PARSERS[target_type](raw) if is_string else raw.try_cast(target_type)
            )
    return rows.withColumns(converted)


def with_date_formats(rows: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Parse a raw feed's string payment and call dates as timestamps, also accepting the given ``formats``."""
    string_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name in (*PAYMENT_DATES, *CALL_TIMES)
    ]
    return (
        rows.withColumns(
            {name: parse_timestamp(F.col(name), formats) for name in string_cols}
        )
        if string_cols
        else rows
    )


def typed_events(rows: DataFrame, feed_name: str, key: str = KEY) -> DataFrame:
    """Parse the timestamps of logins, tickets or comments, which all use ``create_date`` as their event time."""
    require_columns(rows, feed_name, ["create_date"], key)
    column_types = dict.fromkeys(
        ("create_date", "ptp_date", "callback_date"), "timestamp_ntz"
    )
    return _cast_columns(rows, feed_name, column_types, key)


def typed_payments(rows: DataFrame) -> DataFrame:
    """Parse the payment amount and both date columns. A missing date column is added as null."""
    require_columns(rows, "the payment feed", ["amt_payment"])
    date_types = dict.fromkeys(PAYMENT_DATES, "date")
    return with_optional_columns(
        _cast_columns(
            rows, "the payment feed", {"amt_payment": AMOUNT_TYPE, **date_types}
        ),
        date_types,
    )


def typed_calls(rows: DataFrame) -> DataFrame:
    """Parse the timestamps and counters of dialer attempts."""
    column_types = dict.fromkeys(CALL_TIMES, "timestamp_ntz") | dict.fromkeys(
        CALL_COUNTERS, "int"
    )
    return _cast_columns(rows, "the call feed", column_types)


def dated_payments(rows: DataFrame) -> DataFrame:
    """Return typed payments with ``day`` set to the payment date, falling back to the date credited."""
    return typed_payments(rows).withColumn("day", F.coalesce(*PAYMENT_DATES))


def dated_calls(rows: DataFrame) -> DataFrame:
    """Return typed calls with an ``answered`` flag, plus ``call_at`` and ``day`` from the first non-null timestamp."""
    require_columns(rows, "the call feed", [*CALL_TIMES, "disposition"])
    call_at = F.coalesce(*CALL_TIMES)
    derived = {
        "call_at": call_at,
        "day": call_at.cast("date"),
        "answered": is_answered(F.col("disposition")),
    }
    return typed_calls(rows).withColumns(derived)


def dated_events(rows: DataFrame, feed_name: str, key: str = KEY) -> DataFrame:
    """Return typed events with ``day`` derived from ``create_date``."""
    return typed_events(rows, feed_name, key).withColumn(
        "day", F.col("create_date").cast("date")
    )


def is_valid_payment() -> Column:
    """Return a predicate for payments that have a non-null ``day`` and a positive amount, and did not bounce."""
    is_bounced = has_status(F.col("presentation_status"), "BOUNCED")
    return F.col("day").isNotNull() & (F.col("amt_payment") > 0) & ~is_bounced


def logins(tables: Tables) -> DataFrame:
    """Return one row per app login."""
    return dated_events(tables["device_login_logs"], "the login feed")


def tickets(tables: Tables) -> DataFrame:
    """Return one row per support ticket."""
    return dated_events(tables["ts_tickets"], "the ticket feed", "user_id")


def payments(tables: Tables) -> DataFrame:
    """Return one row per payment export line; a transaction can have several lines."""
    return dated_payments(tables["payment_rows"])


def comments(tables: Tables) -> DataFrame:
    """Return one row per agent comment, with label IDs unresolved."""
    return dated_events(tables["collection_comment_data"], "the comment feed")


def calls(tables: Tables) -> DataFrame:
    """Return one row per dialer attempt."""
    return dated_calls(tables["ivr_calls"])


def with_month_calls(tables: Tables, as_of: date) -> Tables:
    """Return ``tables`` with calls filtered to ``as_of``'s month, so a monthly report doesn't scan other months."""
    in_month = first_in_calendar_month([F.col(name) for name in CALL_TIMES], as_of)
    return tables.replacing(
        ivr_calls=lambda: _with_call_times(tables["ivr_calls"]).filter(in_month)
    )


def _with_call_times(rows: DataFrame) -> DataFrame:
    require_columns(rows, "the call feed", CALL_TIMES)
    return with_date_formats(rows, ())


FEED_READERS: dict[str, Callable[[Tables], DataFrame]] = {
    "logins": logins,
    "tickets": tickets,
    "payments": payments,
    "comments": comments,
    "calls": calls,
}
