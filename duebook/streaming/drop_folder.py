"""Maintain running totals from export files as they arrive in the drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.aggregates import TOTAL_TYPE
from duebook.functions.keys import KEY
from duebook.operators.columns import drop_null_keys, union_by_name
from duebook.plans.file_loads import SUMMARISED_COLUMNS, file_statuses, unused_files
from duebook.sources.batch_tables import AppendTable, KeyedTable, KeyedCombiner
from duebook.sources.feeds import dated_calls, dated_payments
from duebook.sources.files import DecodedFolder
from duebook.sources.folders import DROP_FOLDER, archived_folder, list_folder
from duebook.sources.layouts import CALLS, PAYMENTS
from duebook.sources.outputs import OutputFolder
from duebook.sources.scratch import create_scratch_folder
from duebook.sources.tables import Source, open_tables
from duebook.streaming.sinks import start, await_queries

_TOTALS_SCHEMA = f"feed string, {KEY} string, activity_day date, row_count long, amount {TOTAL_TYPE}, connects long"


def stream_drop_folder(
    spark: SparkSession,
    source: Source,
    *,
    drop_dir: str | None = None,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Add each new payment or call export to totals per feed, customer and day, and log unusable files.

    Files are read from ``drop_dir`` if given, otherwise from the ``drop_files`` archive table.
    """
    root = OutputFolder(spark, output_dir).root
    totals_table = KeyedTable(
        root / "live_drop_totals", KeyedCombiner("sum", ["feed", KEY, "activity_day"])
    )
    skipped_table = AppendTable(root / "live_skipped_files")

    def write_batch(batch_df: DataFrame, batch_id: int | str) -> None:
        with DecodedFolder(batch_df, needs=SUMMARISED_COLUMNS) as drops:
            # Run this single scan first to decode the files once. Otherwise both scans for the totals would do it.
            skipped_table.apply(
                str(batch_id), unused_files(file_statuses(drops)).hint("rebalance")
            )
            totals_table.apply(str(batch_id), _contributions(drops))

    if drop_dir is None:
        files_df = archived_folder(
            open_tables(spark, source).stream("drop_files"), DROP_FOLDER
        )
        await_queries(start(files_df, totals_table.location, write_batch, every))
        return totals_table.read(_TOTALS_SCHEMA)

    # Spark's file stream source skips empty files and names that start with _, so each trigger lists the folder itself.
    # New paths are committed to a manifest first, so that a restart replays the same files under the same batch ID.
    listing_df = list_folder(spark, drop_dir)
    manifest = AppendTable(root / "live_taken_files")

    def ingest_new_files(*_: object) -> None:
        new_files_df = listing_df.join(
            manifest.read(listing_df.schema).select("file_path"),
            "file_path",
            "left_anti",
        )
        if not new_files_df.isEmpty():
            batch_id = str(len(manifest.applied_batches))
            manifest.apply(batch_id, new_files_df.withColumn("batch", F.lit(batch_id)))
        committed_count = min(
            len(skipped_table.applied_batches), len(totals_table.applied_batches)
        )
        for batch_id in manifest.applied_batches[committed_count:]:
            write_batch(manifest.read().filter(F.col("batch") == batch_id), batch_id)

    trigger_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    await_queries(
        start(trigger_df, create_scratch_folder(spark), ingest_new_files, every)
    )
    return totals_table.read(_TOTALS_SCHEMA)


def _contributions(drops: DecodedFolder) -> DataFrame:
    """Return each payment or call row's increments to the totals, dropping rows without an ID or date."""
    common_columns = [
        KEY,
        F.col("day").alias("activity_day"),
        F.lit(1).cast("long").alias("row_count"),
    ]
    payments_df = dated_payments(drops.rows(PAYMENTS)).select(
        F.lit(PAYMENTS.name).alias("feed"),
        *common_columns,
        F.col("amt_payment").cast(TOTAL_TYPE).alias("amount"),
    )
    calls_df = dated_calls(drops.rows(CALLS)).select(
        F.lit(CALLS.name).alias("feed"),
        *common_columns,
        F.col("answered").cast("long").alias("connects"),
    )
    return drop_null_keys(union_by_name([payments_df, calls_df]), "activity_day")
