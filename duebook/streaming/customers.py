"""Live tables with one row per customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.features.comments import build_comment_features
from duebook.features.logins import build_login_features
from duebook.features.outcomes import CommentLabels, OutcomeRanking
from duebook.features.payments import later_payment_date
from duebook.features.roster import build_roster
from duebook.functions.keys import KEY
from duebook.operators.columns import union_by_name, with_optional_columns
from duebook.operators.joins import filter_to_customers
from duebook.period import DEFAULT_AS_OF
from duebook.sources import feeds
from duebook.sources.batch_tables import KeyedTable, KeyedCombiner
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Source, open_tables
from duebook.streaming.sinks import (
    upsert_streaming_aggregate,
    start_table_sink,
    await_queries,
)


def stream_login_features(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the login flag and latest login for customers in collections, in one table per month."""
    tables = open_tables(spark, source)
    features_df = build_login_features(
        tables.stream("device_login_logs"), tables["collection_view"], as_of
    )
    return upsert_streaming_aggregate(
        features_df,
        [KEY],
        OutputFolder(spark, output_dir).root / f"live_logins/{as_of:%Y-%m}",
        every,
    )


def stream_comment_features(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the six comment features, in one table per reporting date.

    "Last" and "earliest" are based on event time, not arrival time.
    """
    tables = open_tables(spark, source)
    comments_df = tables.stream("collection_comment_data")
    features_df = build_comment_features(
        comments_df, CommentLabels(tables), as_of, ladder=OutcomeRanking.of(tables)
    )
    return upsert_streaming_aggregate(
        features_df,
        [KEY],
        OutputFolder(spark, output_dir).root / f"live_comments/{as_of}",
        every,
    )


def stream_customer_activity(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one row per allocated customer with their latest activity in each of the five feeds.

    The feeds are unioned rather than joined, so an idle feed doesn't block the others. Every value is
    a maximum, so no state is needed beyond the stored table.
    """
    tables = open_tables(spark, source)
    streams = tables.replacing(
        **{name: tables.stream(name) for name in feeds.TABLES.values()}
    )
    created_at = F.col("create_date")
    started_at = F.col("start_date")
    activity_df = union_by_name(
        [
            feeds.logins(streams).select(KEY, created_at.alias("last_login_at")),
            feeds.tickets(streams).select(KEY, created_at.alias("last_ticket_at")),
            feeds.payments(streams).select(
                KEY, later_payment_date().alias("latest_payment_date")
            ),
            feeds.comments(streams).select(KEY, created_at.alias("last_comment_at")),
            feeds.calls(streams).select(
                KEY,
                started_at.alias("last_call_at"),
                F.when(F.col("answered"), started_at).alias("last_answered_at"),
            ),
        ]
    )
    roster_df = build_roster(tables)
    max_combiner = KeyedCombiner("max", [KEY])
    table = KeyedTable(
        OutputFolder(spark, output_dir).root / "live_activity", max_combiner
    )
    table.apply("roster", with_optional_columns(roster_df, dict(activity_df.dtypes)))
    await_queries(
        start_table_sink(
            activity_df,
            table,
            every,
            lambda df, _: filter_to_customers(max_combiner(df), roster_df),
        )
    )
    return table.read()
