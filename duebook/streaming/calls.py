"""Streaming aggregations of dialer calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.features.calls import call_count_aggregates
from duebook.functions.aggregates import total
from duebook.functions.keys import KEY, row_fingerprint
from duebook.functions.labels import label_or
from duebook.operators.columns import drop_null_keys
from duebook.sources.batch_tables import DailyTable, KeyedCombiner
from duebook.sources.feeds import dated_calls
from duebook.sources.layouts import CALLS
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Source, open_tables
from duebook.streaming.sinks import (
    deduplicate_stream,
    upsert_streaming_aggregate,
    start_table_sink,
    await_queries,
)


def stream_daily_call_counts(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily attempt and connect counts per customer, deduplicating redelivered calls.

    Rows are duplicates if all export columns match; the state store holds their fingerprint, not the full row.
    """
    raw_df = open_tables(spark, source).stream("ivr_calls")
    calls_df = dated_calls(
        raw_df.withColumn("call", row_fingerprint(*map(F.col, CALLS.columns)))
    )
    deduplicated_df = deduplicate_stream(
        drop_null_keys(calls_df, "day").select(KEY, "day", "answered", "call.*")
    )

    def count_calls(batch_df: DataFrame, _: int) -> DataFrame:
        return batch_df.groupBy(KEY, F.col("day").alias("call_day")).agg(
            *call_count_aggregates()
        )

    location = OutputFolder(spark, output_dir).root / "live_call_counts"
    counts_table = DailyTable(
        location, KeyedCombiner("sum", [KEY, "call_day"]), "call_day"
    )
    await_queries(start_table_sink(deduplicated_df, counts_table, every, count_calls))
    return counts_table.read(count_calls(deduplicated_df, 0).schema)


def stream_campaign_hourly(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly attempts, connects and spend per campaign. Late calls update their event-time window."""
    hourly_df = (
        dated_calls(open_tables(spark, source).stream("ivr_calls"))
        .groupBy(F.window("start_date", "1 hour"), label_or("campaign_name"))
        .agg(*call_count_aggregates(), total("credits_used").alias("credits_used"))
        .select(
            F.col("window.start").alias("hour_start"),
            "campaign_name",
            "attempts",
            "connects",
            "credits_used",
        )
    )
    location = OutputFolder(spark, output_dir).root / "live_campaign_hours"
    return upsert_streaming_aggregate(
        hourly_df, ["hour_start", "campaign_name"], location, every
    )
