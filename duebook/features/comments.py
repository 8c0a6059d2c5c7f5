"""Per-customer contact outcome features for the reporting month, derived from agent comments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.features.outcomes import (
    DEFAULT_OUTCOME_RANKING,
    CommentLabels,
    OutcomeRanking,
)
from duebook.functions.aggregates import (
    best_by_priority,
    contactability,
    latest_on_previous_day,
    latest_row,
)
from duebook.functions.dates import in_calendar_month
from duebook.functions.keys import KEY
from duebook.operators.columns import drop_null_keys
from duebook.operators.joins import align_to_roster
from duebook.sources.feeds import dated_events


def filter_month_comments(comments: DataFrame, as_of: date) -> DataFrame:
    """Return comments with a customer ID that were created in ``as_of``'s calendar month."""
    feed = drop_null_keys(dated_events(comments, "the comment feed"))
    return feed.filter(in_calendar_month(F.col("create_date"), as_of))


def build_comment_features(
    comments: DataFrame,
    labels: CommentLabels,
    as_of: date,
    roster: DataFrame | None = None,
    ladder: OutcomeRanking = DEFAULT_OUTCOME_RANKING,
) -> DataFrame:
    """Build six features in one aggregation, all null for customers with no comments this month.

    - ``yesterday_comment``: the disposition of yesterday's latest comment; always null on the 1st of the month.
    - ``mtd_most_positive_comment``: the highest-ranked outcome, with ties broken by earliest comment.
    - ``contactable_vs_nc`` and ``mtd_comment_count``.
    - ``latest_ptp_date`` and ``latest_callback_date``: taken from the latest comment, even if null.
    """
    created_at = F.col("create_date")
    outcome = F.col("outcome")
    latest_comment = latest_row(created_at, F.col("ptp_date"), F.col("callback_date"))
    features = (
        labels.decode_dispositions(filter_month_comments(comments, as_of))
        .groupBy(KEY)
        .agg(
            latest_on_previous_day(created_at, F.col("disposition"), as_of).alias(
                "yesterday_comment"
            ),
            best_by_priority(outcome, ladder.priority(outcome), created_at).alias(
                "mtd_most_positive_comment"
            ),
            contactability(F.col("sub_disposition"), ladder.contactable).alias(
                "contactable_vs_nc"
            ),
            F.count("*").alias("mtd_comment_count"),
            latest_comment["ptp_date"].alias("latest_ptp_date"),
            latest_comment["callback_date"].alias("latest_callback_date"),
        )
    )
    return align_to_roster(features, roster)
