"""Customer master table for the collections team, with one wide row per allocated customer."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from duebook.features.calls import compute_call_totals
from duebook.features.comments import build_comment_features
from duebook.features.logins import build_login_features
from duebook.features.outcomes import CommentLabels, OutcomeRanking
from duebook.features.payments import payment_features
from duebook.features.tickets import build_ticket_features
from duebook.operators.joins import attach_features, merge_features
from duebook.sources.tables import Tables

log = logging.getLogger(__name__)

FEEDS = ("logins", "tickets", "payments", "comments", "calls")


def build_feed_summary(tables: Tables, feed: str, as_of: date) -> DataFrame:
    """Build one feed's features for the customers in that feed, excluding the per-day call columns."""
    match feed:
        case "logins":
            return build_login_features(
                tables["device_login_logs"], tables["collection_view"], as_of
            )
        case "tickets":
            return build_ticket_features(tables["ts_tickets"], as_of)
        case "payments":
            return payment_features(tables["payment_rows"], as_of)
        case "comments":
            comments = tables["collection_comment_data"]
            labels = CommentLabels(tables)
            return build_comment_features(
                comments, labels, as_of, ladder=OutcomeRanking.of(tables)
            )
        case "calls":
            return compute_call_totals(tables["ivr_calls"], as_of)
    raise ValueError(f"unknown feed {feed!r}; the feeds are {FEEDS}")


def build_master_view(
    tables: Tables, as_of: date, roster: DataFrame | None, feeds: Iterable[str] = FEEDS
) -> DataFrame:
    """Build the master table columns for the given feeds as a single lazy plan, without materializing it.

    Without a roster, the result includes customers from any feed, and a null ``app_login`` is not filled with No.
    """
    summaries = [build_feed_summary(tables, feed, as_of) for feed in feeds]
    if roster is None:
        log.warning(
            "no roster was found; keeping every customer that appears in a feed"
        )
        return merge_features(summaries)
    master = attach_features(roster, summaries)
    return (
        master.fillna({"app_login": "No"}) if "app_login" in master.columns else master
    )
