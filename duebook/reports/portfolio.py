"""Portfolio reports: contact coverage, the collection funnel, segment totals and agent worklists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.features.calls import compute_call_totals
from duebook.features.master import build_master_view
from duebook.features.outcomes import STOP_CALLING, CommentLabels, OutcomeRanking
from duebook.features.payments import is_current_payment
from duebook.features.roster import get_distinct_keys, build_roster
from duebook.functions.aggregates import money_total, total
from duebook.functions.dates import in_calendar_month, in_month_to_date, through_date
from duebook.functions.keys import KEY
from duebook.functions.labels import label_or
from duebook.operators.columns import drop_null_keys, union_by_name
from duebook.operators.joins import align_to_roster, attach_features, with_roster_flag
from duebook.period import DEFAULT_AS_OF, month_end
from duebook.sources import feeds
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Source, open_tables

WORKLIST_LENGTH = 100
NEGLECT_DAYS = 14
CUBE_DIMENSIONS = ("app_login", "latest_ticket_recency_bucket", "contactable_vs_nc")


def off_roster_activity(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate this month's calls, comments and payments for customers excluded from roster-based reports."""
    tables = feeds.with_month_calls(open_tables(spark, source), as_of)
    activity = union_by_name(
        [
            feeds.calls(tables).select(
                KEY, "day", F.lit(True).alias("call"), "credits_used"
            ),
            feeds.comments(tables).select(KEY, "day", F.lit(True).alias("comment")),
            feeds.payments(tables).select(
                KEY, "day", F.lit(True).alias("payment"), "amt_payment"
            ),
        ]
    )
    by_customer = (
        drop_null_keys(activity)
        .filter(in_calendar_month(F.col("day"), as_of))
        .groupBy(KEY)
        .agg(
            F.count("call").alias("call_count"),
            total("credits_used").alias("credits_used"),
            F.count("comment").alias("comment_count"),
            F.count("payment").alias("payment_count"),
            money_total("amt_payment").alias("amount"),
        )
    )
    return (
        with_roster_flag(by_customer, build_roster(tables))
        .filter(~F.col("on_roster"))
        .drop("on_roster")
    )


def collection_funnel(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count this month's allocated, attempted, reached, promised and paid customers per allocation sheet.

    Each step up to ``promised_and_paid`` is a subset of the previous step; ``paid`` counts all payers.
    """
    tables = feeds.with_month_calls(open_tables(spark, source), as_of)
    attempted_flag = F.lit(True).alias("attempted")
    comments = CommentLabels(tables).with_sub_disposition(feeds.comments(tables))
    is_contact = OutcomeRanking.of(tables).is_contact()
    has_promise = F.col("ptp_date").isNotNull()
    activity = union_by_name(
        [
            comments.select(
                KEY,
                "day",
                attempted_flag,
                is_contact.alias("reached"),
                has_promise.alias("promised"),
            ),
            feeds.calls(tables).select(
                KEY, "day", attempted_flag, F.col("answered").alias("reached")
            ),
            feeds.payments(tables).select(KEY, "day", F.lit(True).alias("paid")),
        ]
    )
    funnel_flags = (
        activity.filter(in_month_to_date(F.col("day"), as_of))
        .groupBy(KEY)
        .agg(
            *(
                F.bool_or(step).alias(step)
                for step in ("attempted", "reached", "promised", "paid")
            )
        )
    )
    reached_and_promised = F.col("reached") & F.col("promised")
    return (
        get_distinct_keys(tables["allocation_rows"], "source_file")
        .join(funnel_flags, KEY, "left")
        .groupBy("source_file")
        .agg(
            F.count("*").alias("allocated"),
            F.count_if("attempted").alias("attempted"),
            F.count_if("reached").alias("reached"),
            F.count_if(reached_and_promised).alias("promised"),
            F.count_if(reached_and_promised & F.col("paid")).alias("promised_and_paid"),
            F.count_if("paid").alias("paid"),
        )
    )


def portfolio_cube(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate the master view by app usage, ticket recency and contactability, with all subtotals.

    Null dimension values are labelled ``none``, and rolled-up dimensions are labelled ``all``.
    """
    tables = open_tables(spark, source)
    segment_totals = (
        build_master_view(tables, as_of, build_roster(tables))
        .groupBy(*(label_or(name, "none") for name in CUBE_DIMENSIONS))
        .agg(
            F.count("*").alias("customers"),
            F.count("payment_count_this_month").alias("payers"),
            F.sum("sum_paid_this_month").alias("amount"),
            F.sum("MTD_AI").alias("attempts"),
            F.sum("MTD_CI").alias("connects"),
        )
    )
    cube = segment_totals.cube(*CUBE_DIMENSIONS).agg(
        total("customers").alias("customers"),
        total("payers").alias("payers"),
        money_total("amount").alias("amount"),
        total("attempts").alias("attempts"),
        total("connects").alias("connects"),
        (total("payers") / total("customers")).alias("payer_rate"),
    )
    return cube.fillna("all", list(CUBE_DIMENSIONS))


def agent_worklist(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    length: int = WORKLIST_LENGTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a worklist of the top ``length`` unpaid customers to call for each allocation sheet.

    Customers are ranked by their best outcome this month, then by the number of answered calls. Those who
    have ever asked not to be called are excluded.
    """
    tables = open_tables(spark, source)
    outcome_ranking = OutcomeRanking.of(tables)
    created_at = F.col("create_date")
    outcome = F.col("outcome")
    outcome_summary = (
        CommentLabels(tables)
        .with_outcome(
            feeds.comments(tables).filter(through_date(created_at, month_end(as_of)))
        )
        .groupBy(KEY)
        .agg(
            F.min(
                F.when(
                    in_calendar_month(created_at, as_of),
                    outcome_ranking.priority(outcome),
                )
            ).alias("priority"),
            F.bool_or(
                through_date(created_at, as_of) & (outcome == STOP_CALLING)
            ).alias("stopped"),
        )
    )
    payers = (
        feeds.payments(tables)
        .filter(is_current_payment(as_of))
        .select(KEY, F.lit(True).alias("paid"))
        .distinct()
    )
    connects = compute_call_totals(tables["ivr_calls"], as_of).select(
        KEY, F.col("MTD_CI").alias("connects")
    )
    rank_window = Window.partitionBy("source_file").orderBy(
        "priority", F.desc("connects"), KEY
    )
    # Spark applies the top-N limit within each task before the shuffle, so a very large sheet does not cause skew.
    worklists = (
        attach_features(
            get_distinct_keys(tables["allocation_rows"], "source_file"),
            [outcome_summary, payers, connects],
        )
        .fillna(
            {
                "priority": outcome_ranking.unranked,
                "stopped": False,
                "paid": False,
                "connects": 0,
            }
        )
        .filter(~F.col("stopped") & ~F.col("paid"))
        .select(
            "source_file",
            F.row_number().over(rank_window).alias("list_position"),
            KEY,
            "priority",
            "connects",
        )
        .filter(F.col("list_position") <= length)
    )
    by_sheet = worklists.withColumn("sheet", _safe_folder_name(F.col("source_file")))
    return (
        OutputFolder(spark, output_dir)
        .write_table("agent_worklist", by_sheet, "sheet")
        .drop("sheet")
    )


def neglected_customers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = NEGLECT_DAYS,
) -> DataFrame:
    """Return allocated customers with no contact attempt by an agent or the dialer for at least ``days`` days."""
    tables = open_tables(spark, source)
    last_attempts = (
        union_by_name(
            read_feed(tables).select(KEY, "day")
            for read_feed in (feeds.comments, feeds.calls)
        )
        .filter(through_date(F.col("day"), as_of))
        .groupBy(KEY)
        .agg(F.max("day").alias("last_attempt_day"))
    )
    return (
        align_to_roster(last_attempts, build_roster(tables))
        .withColumn("days_since", F.datediff(F.lit(as_of), "last_attempt_day"))
        .filter(F.col("days_since").isNull() | (F.col("days_since") >= days))
    )


def _safe_folder_name(text: Column) -> Column:
    """Build a readable, filesystem-safe name, with a hash suffix to avoid collisions between similar names."""
    sanitized = F.substring(F.regexp_replace(text, "[^A-Za-z0-9._-]", "_"), 1, 100)
    return F.concat_ws("-", sanitized, F.hex(F.xxhash64(text)))
