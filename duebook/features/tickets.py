"""Source channel and recency features for each customer's latest support ticket."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.aggregates import latest_row
from duebook.functions.dates import after_date, calendar_months_apart, recency_bucket
from duebook.functions.keys import KEY
from duebook.operators.columns import drop_null_keys, require_columns
from duebook.operators.joins import align_to_roster
from duebook.sources.feeds import dated_events

# Tickets created on or before this date are too old to report.
TICKETS_SINCE = date(2024, 1, 1)


def filter_valid_tickets(tickets: DataFrame, since: date = TICKETS_SINCE) -> DataFrame:
    """Return tickets with a customer ID and a creation date strictly after ``since``."""
    require_columns(tickets, "the ticket feed", ["source"], key="user_id")
    feed = dated_events(tickets, "the ticket feed", "user_id")
    return drop_null_keys(feed).filter(after_date(F.col("create_date"), since))


def build_ticket_features(
    tickets: DataFrame,
    as_of: date,
    roster: DataFrame | None = None,
    since: date = TICKETS_SINCE,
) -> DataFrame:
    """Build ``latest_ticket_source`` and ``latest_ticket_recency_bucket``, both null for customers with no tickets.

    Tickets are ordered by date, ignoring time of day, with ties broken by the greatest source value.
    Recency is the absolute difference from ``as_of`` in calendar months.
    """
    latest = (
        filter_valid_tickets(tickets, since)
        .groupBy(KEY)
        .agg(latest_row(F.col("day"), F.col("source")).alias("t"))
    )
    age_months = calendar_months_apart(F.col("t.day"), F.lit(as_of))
    features = latest.select(
        KEY,
        F.col("t.source").alias("latest_ticket_source"),
        recency_bucket(age_months).alias("latest_ticket_recency_bucket"),
    )
    return align_to_roster(features, roster)
