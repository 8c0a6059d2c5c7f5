"""Data quality checks that catch feed problems before they silently become nulls in the master view."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.features.roster import build_roster
from duebook.functions.aggregates import TOTAL_TYPE, money_total, total
from duebook.functions.dates import after_date
from duebook.functions.keys import KEY, normalize_key, row_fingerprint
from duebook.functions.labels import label_or
from duebook.functions.parsing import parse_amount, parse_date
from duebook.operators.columns import drop_nulls, require_columns, union_by_name
from duebook.operators.grids import build_spine
from duebook.operators.joins import with_roster_flag
from duebook.period import DEFAULT_AS_OF
from duebook.session import run_concurrently
from duebook.sources import feeds
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Source, Tables, open_tables

# Columns that the daily jobs require from each feed. The id column comes first.
REQUIRED_COLUMNS = {
    "logins": (KEY, "create_date"),
    "tickets": ("user_id", "create_date", "source"),
    "payments": (KEY, "amt_payment", *feeds.PAYMENT_DATES),
    "comments": (
        KEY,
        "create_date",
        "comment_id",
        "dis_head",
        "dis_body",
        "ptp_date",
        "callback_date",
    ),
    "calls": (KEY, *feeds.CALL_TIMES, "disposition"),
}
# Ingestion metadata columns, which describe the load rather than the event.
LANDING_COLUMNS = ("row_id", "source_file", "loaded_at")
MAX_CALL_DURATION = timedelta(hours=1)
FILE_TABLES = ("allocation_rows", "payment_rows", "ivr_calls")
# Maps each label foreign key column to the kind of label it references.
LABEL_FOREIGN_KEYS = {
    "dis_head": "header",
    "dis_body": "disposition",
    "dis_sub": "sub_disposition",
    "status_id": "status",
}


def customer_id_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """List the raw ids in the file feeds that normalization changes, with their normalized values and row counts."""
    tables = open_tables(spark, source)
    raw_id = F.col("raw_id")
    id_variants = (
        union_by_name(
            tables[name].select(
                F.lit(name).alias("source_table"), F.col(KEY).alias("raw_id")
            )
            for name in FILE_TABLES
        )
        .filter(~raw_id.eqNullSafe(normalize_key(raw_id)))
        .groupBy("source_table", "raw_id")
        .agg(normalize_key(raw_id).alias(KEY), F.count("*").alias("row_count"))
    )
    return with_roster_flag(id_variants, build_roster(tables)).select(
        *id_variants.columns, "on_roster"
    )


def text_id_match_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the payments and calls that match each allocated id as text with those that match after normalization.

    Normalization maps ``0123``, ``123.0`` and ``123`` to one customer. ``merged_ids`` counts the allocated ids merged,
    and the gap between the two sets of metrics shows the impact. All feed rows count, regardless of date or status.
    """
    tables = open_tables(spark, source)
    text_id = normalize_key(F.col(KEY), numeric=False).alias("text_id")
    payments = feeds.typed_payments(
        tables["payment_rows"].withColumn("text_id", text_id)
    )
    flagged_feeds = [
        tables["allocation_rows"].select(text_id, F.lit(True).alias("allocated")),
        payments.select("text_id", F.lit(True).alias("payment"), "amt_payment"),
        tables["ivr_calls"].select(text_id, F.lit(True).alias("call")),
    ]
    by_text_id = (
        drop_nulls(union_by_name(flagged_feeds), "text_id")
        .groupBy("text_id")
        .agg(
            F.max("allocated").alias("allocated"),
            F.count("payment").alias("text_payments"),
            F.count("call").alias("text_calls"),
            money_total("amt_payment").alias("text_amount"),
        )
    )
    # Variants of an id differ only in zero padding, so the window partitions stay small.
    id_window = Window.partitionBy("clean_id")
    comparison = by_text_id.withColumn(
        "clean_id", normalize_key(F.col("text_id"))
    ).select(
        "allocated",
        "text_id",
        "clean_id",
        F.count("allocated").over(id_window).alias("merged_ids"),
        "text_payments",
        "text_calls",
        "text_amount",
        F.sum("text_payments").over(id_window).alias("clean_payments"),
        F.sum("text_calls").over(id_window).alias("clean_calls"),
        F.sum("text_amount").over(id_window).cast(TOTAL_TYPE).alias("clean_amount"),
    )
    return comparison.filter("allocated").drop("allocated")


def feed_quality_report(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """For each feed, the rows without an id or a day, off the roster, in the future, or repeated.

    Repeats are found by a fingerprint within each customer, so the rows themselves are not shuffled.
    """
    tables = open_tables(spark, source)
    fingerprint_counts = (
        union_by_name(_fingerprint_feed(tables, feed) for feed in feeds.TABLES)
        .groupBy("feed", KEY, "day", "fingerprint.forward", "fingerprint.backward")
        .agg(F.count("*").alias("rows"))
    )
    by_customer = fingerprint_counts.groupBy("feed", KEY).agg(
        F.sum("rows").alias("rows"),
        _count_rows_where(F.col("day").isNull()).alias("missing_day"),
        _count_rows_where(after_date(F.col("day"), as_of)).alias("after_as_of"),
        (F.sum("rows") - F.count("*")).alias("repeated_rows"),
    )
    feed_spine = build_spine(spark, "feed", F.lit(list(feeds.TABLES)))
    return (
        union_by_name([with_roster_flag(by_customer, build_roster(tables)), feed_spine])
        .groupBy("feed")
        .agg(
            total("rows").alias("row_count"),
            _count_rows_where(F.col(KEY).isNull()).alias("missing_id"),
            _count_rows_where(F.col(KEY).isNotNull() & ~F.col("on_roster")).alias(
                "off_roster"
            ),
            *(
                total(name).alias(name)
                for name in ("missing_day", "after_as_of", "repeated_rows")
            ),
        )
    )


def feed_arrival_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the ingestion lag distribution for payments and calls, to show when a day's figures are final.

    ``share_landed`` is the cumulative share of a feed's dated rows loaded within ``days_late`` days. Rows loaded
    before their event date, such as post-dated cheques, count as 0 days late.
    """
    tables = open_tables(spark, source)
    days_late = F.greatest(
        F.datediff(F.col("loaded_at").cast("date"), "day"), F.lit(0)
    ).alias("days_late")
    lag_counts = (
        union_by_name(
            drop_nulls(feeds.FEED_READERS[feed](tables), "day").select(
                F.lit(feed).alias("feed"), days_late
            )
            for feed in ("payments", "calls")
        )
        .groupBy("feed", "days_late")
        .agg(F.count("*").alias("row_count"))
    )
    feed_window = Window.partitionBy("feed")
    cumulative_count = F.sum("row_count").over(feed_window.orderBy("days_late"))
    return lag_counts.withColumn(
        "share_landed", cumulative_count / F.sum("row_count").over(feed_window)
    )


def call_record_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count inconsistent call records and sum the credits billed for unanswered calls per dialer node.

    The master view dates calls by their answer timestamp. A node that sets it on unanswered calls therefore
    inflates attempts, and one that omits it on answered calls undercounts connects.
    """
    is_answered = F.col("answered")
    has_answer_time = F.col("answer_date").isNotNull()
    start = F.col("start_date")
    end = F.col("end_date")
    return (
        feeds.calls(open_tables(spark, source))
        .groupBy(label_or("slave_id"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~is_answered & has_answer_time).alias("stamped_but_unanswered"),
            F.count_if(is_answered & ~has_answer_time).alias("answered_but_unstamped"),
            F.count_if(end < start).alias("ended_before_start"),
            F.count_if(end > start + F.lit(MAX_CALL_DURATION)).alias("left_hanging"),
            total(F.when(~is_answered, F.col("credits_used"))).alias(
                "credits_without_answer"
            ),
        )
    )


def payment_checks() -> dict[str, tuple[Column, Column]]:
    """Return the validation checks for raw payment rows, mapping each name to its failure condition and raw value."""
    created = F.col("create_date")
    received = F.col("received_date")
    invalid_created = parse_date(created).isNull()
    invalid_received = parse_date(received).isNull()
    return {
        "no_id": (normalize_key(F.col(KEY)).isNull(), F.col(KEY)),
        "bad_amount": (
            parse_amount(F.col("amt_payment")).isNull(),
            F.col("amt_payment"),
        ),
        "bad_create_date": (created.isNotNull() & invalid_created, created),
        "bad_received_date": (received.isNotNull() & invalid_received, received),
        "no_date": (invalid_created & invalid_received, F.lit(None).cast("string")),
    }


def quarantine_payment_rows(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write valid payment rows, parsed, to an accepted table and invalid rows, unchanged, to a quarantine table.

    Returns one row per quarantined row and failed check. Negative amounts and future dates are considered valid.
    """
    outputs = OutputFolder(spark, output_dir)
    raw_payments = open_tables(spark, source)["payment_rows"]
    checks = payment_checks()
    is_invalid = reduce(or_, (failed for failed, _ in checks.values()))
    errors = (
        F.when(
            failed,
            F.struct(F.lit(check_name).alias("problem"), raw_value.alias("raw_value")),
        )
        for check_name, (failed, raw_value) in checks.items()
    )
    output_dfs = {
        "quarantined_payments": raw_payments.filter(is_invalid).withColumn(
            "problems", F.array_compact(F.array(*errors))
        ),
        "accepted_payments": feeds.typed_payments(raw_payments.filter(~is_invalid)),
    }
    quarantined, _ = run_concurrently(
        spark, lambda name: outputs.write_table(name, output_dfs[name]), output_dfs
    )
    return quarantined.select("row_id", F.inline("problems"), "source_file")


def comment_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check referential integrity by counting null, matched and dangling references for each comment foreign key.

    References are pre-aggregated by value before the join, so a frequently used label is looked up only once.
    """
    tables = open_tables(spark, source)
    comments = tables["collection_comment_data"]
    labels = tables["collection_labels"]
    direct_fk_cols = [
        name for name in (KEY, *LABEL_FOREIGN_KEYS) if name != "status_id"
    ]
    found = F.lit(True).alias("found")

    def tag_fk(name: str) -> Column:
        return F.lit(name).alias("link_name")

    comment_refs = (
        comments.groupBy(F.col("comment_id").alias("id"))
        .agg(F.count("*").alias("rows"))
        .join(tables["st_comment"].select("id", "status_id", found), "id", "left")
    )
    references = union_by_name(
        [
            comments.unpivot([], direct_fk_cols, "link_name", "id").withColumn(
                "rows", F.lit(1)
            ),
            comment_refs.select(
                tag_fk("status_id"), F.col("status_id").alias("id"), "rows"
            ),
        ]
    )
    parent_keys = union_by_name(
        [
            tables["st_customer_detail"].select(tag_fk(KEY), "id", found),
            *(
                labels.filter(labels.kind == kind).select(tag_fk(name), "id", found)
                for name, kind in LABEL_FOREIGN_KEYS.items()
            ),
        ]
    )
    reference_counts = references.groupBy("link_name", "id").agg(
        F.sum("rows").alias("rows")
    )
    lookup_results = union_by_name(
        [
            reference_counts.join(parent_keys, ["link_name", "id"], "left"),
            comment_refs.select(tag_fk("comment_id"), "id", "rows", "found"),
            build_spine(
                spark, "link_name", F.lit([KEY, "comment_id", *LABEL_FOREIGN_KEYS])
            ),
        ]
    )
    is_dangling = F.col("id").isNotNull() & F.col("found").isNull()
    return lookup_results.groupBy("link_name").agg(
        _count_rows_where(F.col("id").isNull()).alias("null_refs"),
        _count_rows_where(F.col("found")).alias("matched_refs"),
        _count_rows_where(is_dangling).alias("dangling_refs"),
        F.count_if(is_dangling).alias("dangling_ids"),
    )


def _count_rows_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("rows")))


def _fingerprint_feed(tables: Tables, feed: str) -> DataFrame:
    table_name, (key_col, *required_cols) = feeds.TABLES[feed], REQUIRED_COLUMNS[feed]
    raw_df = tables[table_name]
    require_columns(raw_df, table_name, required_cols, key_col)
    data_cols = (
        F.col(column) for column in raw_df.columns if column not in LANDING_COLUMNS
    )
    fingerprinted = tables.replacing(
        **{table_name: raw_df.withColumn("fingerprint", row_fingerprint(*data_cols))}
    )
    return feeds.FEED_READERS[feed](fingerprinted).select(
        F.lit(feed).alias("feed"), KEY, "day", "fingerprint"
    )
