"""Point-in-time features built from each customer's activity before a given day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.features.outcomes import (
    REFUSED,
    STOP_CALLING,
    CommentLabels,
    OutcomeRanking,
)
from duebook.functions.dates import through_date
from duebook.functions.keys import KEY
from duebook.operators.columns import drop_null_keys, union_by_name
from duebook.operators.sequences import day_window
from duebook.sources import feeds
from duebook.sources.tables import Tables

# Outcomes up to this priority indicate a payment or a promise to pay.
_WILLING_PRIORITY = 4
_MAX_LOOKBACK_DAYS = 365

# Maps each daily count to the lengths, in days, of the windows it is summed over.
LOOKBACK_WINDOWS = {
    "payments": (7, 30, 90, _MAX_LOOKBACK_DAYS),
    "failed_payments": (_MAX_LOOKBACK_DAYS,),
    "logins": (7, 30),
    "comments": (7, 30),
    "contacts": (30,),
    "willing": (30,),
    "refusals": (30,),
    "promises": (7, 30),
    "calls": (7, 30),
    "connects": (30,),
}
HISTORY_FEATURES = (
    *(
        f"{metric}_{days}d"
        for metric, windows in LOOKBACK_WINDOWS.items()
        for days in windows
    ),
    "since_payment",
)


def build_daily_activity(
    tables: Tables, first_observation_day: date | None, last_day: date
) -> DataFrame:
    """Compute the ``LOOKBACK_WINDOWS`` counts per customer and active ``day``, through ``last_day``.

    Each feed is read only as far back as ``first_observation_day`` requires, or in full if that is ``None``.
    """
    ranking = OutcomeRanking.of(tables)
    outcome = F.col("outcome")
    always = F.lit(True)

    def flag_events(feed: DataFrame, **flags: Column) -> DataFrame:
        if first_observation_day:
            lookback_days = max(max(LOOKBACK_WINDOWS[metric]) for metric in flags)
            feed = feed.filter(
                F.col("day")
                >= F.lit(first_observation_day - timedelta(days=lookback_days))
            )
        return feed.select(
            KEY, "day", *(flag.alias(metric) for metric, flag in flags.items())
        )

    events = union_by_name(
        [
            flag_events(
                feeds.payments(tables),
                payments=always,
                failed_payments=~feeds.is_valid_payment(),
            ),
            flag_events(feeds.logins(tables), logins=always),
            flag_events(
                CommentLabels(tables).with_outcome(feeds.comments(tables)),
                comments=always,
                contacts=ranking.is_contact(),
                willing=ranking.priority(outcome) <= _WILLING_PRIORITY,
                refusals=outcome.isin(REFUSED, STOP_CALLING),
                promises=F.col("ptp_date").isNotNull(),
            ),
            flag_events(feeds.calls(tables), calls=always, connects=F.col("answered")),
        ]
    )
    valid_events = drop_null_keys(events).filter(through_date(F.col("day"), last_day))
    return valid_events.groupBy(KEY, "day").agg(
        *(F.count_if(metric).alias(metric) for metric in LOOKBACK_WINDOWS)
    )


def with_history(
    observations: DataFrame, activity: DataFrame, **extras: Column
) -> DataFrame:
    """Add ``HISTORY_FEATURES`` to each observation, using the customer's activity strictly before its ``day``.

    ``extras`` are additional window expressions over the daily counts, such as forward-looking labels. Both inputs
    have daily granularity, so the date range bounds the size of each customer's window partition.
    """
    features = {
        f"{metric}_{days}d": F.log1p(
            F.zeroifnull(F.sum(metric).over(day_window([KEY], "day", -days, -1)))
        )
        for metric, windows in LOOKBACK_WINDOWS.items()
        for days in windows
    }
    past_year = day_window([KEY], "day", -_MAX_LOOKBACK_DAYS, -1)
    last_payment_day = F.max(F.when(F.col("payments") > 0, F.col("day"))).over(
        past_year
    )
    features["since_payment"] = F.log(
        F.coalesce(F.datediff("day", last_payment_day), F.lit(_MAX_LOOKBACK_DAYS))
    )
    timeline = union_by_name(
        [observations.withColumn("is_probe", F.lit(True)), activity]
    )
    return (
        timeline.withColumns(features | extras)
        .filter("is_probe")
        .select(*observations.columns, *features, *extras)
    )


def has_activity_within(metric: str, start_offset: int, end_offset: int) -> Column:
    """Return whether ``metric`` is positive between the two day offsets, inclusive. Used with :func:`with_history`."""
    return (
        F.zeroifnull(
            F.sum(metric).over(day_window([KEY], "day", start_offset, end_offset))
        )
        > 0
    )
