"""Streaming jobs for the payment feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.features.payments import has_transaction_id
from duebook.features.promises import (
    PROMISE_COLUMNS,
    build_promise_events,
    with_first_payment,
)
from duebook.functions.dates import truncate_to_month
from duebook.functions.keys import KEY
from duebook.operators.joins import push_down_key_filter
from duebook.sources.batch_tables import AppendTable, KeyedTable
from duebook.sources.feeds import dated_events, dated_payments, typed_payments
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Source, open_tables
from duebook.streaming.sinks import (
    deduplicate_stream,
    start,
    start_table_sink,
    await_queries,
)


def stream_payment_dedup(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append deduplicated transaction statuses, regardless of how often or how late exports resend them.

    Rows without a transaction id can't be deduplicated, so they are written unchanged to a separate table.
    """
    raw_payments = open_tables(spark, source).stream("payment_rows")
    statuses = typed_payments(raw_payments.filter(has_transaction_id())).select(
        "transaction_id",
        F.coalesce(F.upper("presentation_status"), F.lit("UNKNOWN")).alias("status"),
        KEY,
        F.col("amt_payment").alias("amount"),
    )
    root = OutputFolder(spark, output_dir).root
    status_table = AppendTable(root / "live_payment_statuses")
    unidentified_table = AppendTable(root / "live_unidentified_payments")
    await_queries(
        start_table_sink(deduplicate_stream(statuses), status_table, every),
        start_table_sink(
            raw_payments.filter(~has_transaction_id()), unidentified_table, every
        ),
    )
    return status_table.read(statuses.schema)


def stream_kept_promises(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each promise to pay once, as soon as a payment fulfils it, regardless of arrival order.

    A stream-stream join would pair all of a customer's promises with all their payments. Instead, both are stored
    sorted by month and customer, and each micro-batch reads only the relevant history: events for its customers
    that end on or after its earliest day.
    """
    tables = open_tables(spark, source)
    root = OutputFolder(spark, output_dir).root
    events = build_promise_events(
        dated_events(tables.stream("collection_comment_data"), "the comment feed"),
        dated_payments(tables.stream("payment_rows")),
    ).withColumn("last_day", F.coalesce("due_day", "paid_day"))
    history_table = KeyedTable(
        root / "live_promise_history", partial(_deduplicate_and_sort, day="last_day")
    )
    output_table = KeyedTable(
        root / "live_kept_promises", partial(_deduplicate_and_sort, day="due_day")
    )
    schema = events.select(*PROMISE_COLUMNS).schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = batch_df.distinct().persist()
        try:
            history_table.apply(str(batch_id), new_events)
            customers = new_events.select(KEY).distinct()
            min_day = F.lit(
                new_events.agg(F.min(F.coalesce("promise_day", "paid_day"))).first()[0]
            )
            recent = push_down_key_filter(
                history_table.read().filter(F.col("last_day") >= min_day), customers
            )
            fulfilled = (
                with_first_payment(recent.join(customers, KEY, "left_semi"))
                .filter("kept")
                .select(*PROMISE_COLUMNS)
            )
            existing = push_down_key_filter(
                output_table.read(schema).filter(F.col("due_day") >= min_day), customers
            )
            output_table.apply(
                str(batch_id),
                fulfilled.join(existing, list(PROMISE_COLUMNS), "left_anti"),
            )
        finally:
            new_events.unpersist()

    await_queries(start(events, output_table.location, process_batch, every))
    return output_table.read(schema)


def _deduplicate_and_sort(rows: DataFrame, day: str) -> DataFrame:
    return rows.distinct().orderBy(truncate_to_month(F.col(day)), KEY)
