"""Update stored tables incrementally from new deliveries.

Each table tracks the deliveries it has processed. Rerunning a job, after an interruption or on a later day, ingests
all unprocessed deliveries, regardless of their load timestamps.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import ConfigurationError
from duebook.features.calls import call_count_aggregates
from duebook.features.payments import (
    has_transaction_id,
    payment_lines,
    summarise_payments,
)
from duebook.features.roster import allocation_roster, build_roster
from duebook.functions.aggregates import TOTAL_TYPE
from duebook.functions.keys import KEY
from duebook.operators.columns import drop_null_keys
from duebook.period import DEFAULT_AS_OF, ONE_DAY, month_start
from duebook.plans.daily_run import ROSTER
from duebook.plans.file_loads import extract_allocation_rows, read_allocation_workbooks
from duebook.session import run_concurrently
from duebook.sources.batch_tables import (
    MERGE_EVERY,
    AppendTable,
    DailyTable,
    KeyedTable,
    KeyedCombiner,
)
from duebook.sources.feeds import PAYMENT_DATES, dated_calls, typed_payments
from duebook.sources.filesystem import Location
from duebook.sources.folders import ALLOCATION_FOLDER, open_folder
from duebook.sources.landings import FeedDeliveries, batch_metadata_dir
from duebook.sources.outputs import OutputFolder
from duebook.sources.scratch import stage
from duebook.sources.tables import Source, open_tables

LEDGER_COLUMNS = (
    "transaction_id",
    "row_id",
    KEY,
    "amt_payment",
    *PAYMENT_DATES,
    "presentation_status",
    "loaded_at",
)
_RESTATED_SCHEMA = f"{KEY} string, call_day date, published_attempts long, published_connects long, attempts long, connects long"


def default_batch_cutoffs(as_of: date) -> tuple[date, ...]:
    """Return the inclusive end dates of the default batches: prior months, month to date, and all later arrivals."""
    return month_start(as_of) - ONE_DAY, as_of, date.max


def payment_ledger_upsert(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    merge_every: int = MERGE_EVERY,
) -> DataFrame:
    """Upsert each transaction's latest record into the ledger as later exports settle, bounce or duplicate it.

    The latest record has the greatest ``loaded_at``, with ties broken by the greatest ``row_id``. Records without
    a transaction id are appended unchanged to a separate table.
    """
    root = OutputFolder(spark, output_dir).root
    deliveries = FeedDeliveries(open_tables(spark, source)["payment_rows"])
    keep_latest = KeyedCombiner(
        "latest", ["transaction_id"], order=["loaded_at", "row_id"]
    )
    ledger = KeyedTable(root / "payment_ledger", keep_latest, merge_every)
    missing_id_table = AppendTable(root / "payments_without_transaction_id")
    transforms = {
        ledger: lambda df: typed_payments(df.filter(has_transaction_id())).select(
            *LEDGER_COLUMNS
        ),
        missing_id_table: lambda df: df.filter(~has_transaction_id()),
    }
    ledger_df, _ = run_concurrently(
        spark,
        lambda table: deliveries.update(
            table, transforms[table], *default_batch_cutoffs(as_of)
        ),
        transforms,
    )
    return ledger_df


def incremental_payment_features(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    merge_every: int = MERGE_EVERY,
) -> DataFrame:
    """Compute payment features for every customer in the feed, using only a stored summary and new records.

    The summary retains dates from the current month onward and aggregates all earlier history into one row
    per customer. It therefore supports any later reporting date, but none in an earlier month.
    """
    summary_dir = OutputFolder(spark, output_dir).root / "payment_summary"
    horizon = month_start(as_of)
    _advance_horizon(summary_dir, horizon)
    summary_table = KeyedTable(
        summary_dir, partial(_aggregate_payments, horizon=horizon), merge_every
    )
    deliveries = FeedDeliveries(open_tables(spark, source)["payment_rows"])
    return summarise_payments(
        deliveries.update(summary_table, payment_lines, *default_batch_cutoffs(as_of)),
        as_of,
    )


def late_call_restatement(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the published daily call counts with late-arriving rows and return the restated counts.

    If nothing has been published yet, the counts as known on ``as_of`` are published first. Restatements cover days
    before ``as_of``, which consumers may have treated as final. Each restatement is appended to ``restated_calls``
    and the latest is returned, so a run with no new data returns the previous restatement.
    """
    root = OutputFolder(spark, output_dir).root
    counts_table = DailyTable(
        root / "daily_call_counts", KeyedCombiner("sum", [KEY, "call_day"]), "call_day"
    )
    deliveries = FeedDeliveries(open_tables(spark, source)["ivr_calls"])
    schema = _call_counts(deliveries.feed).schema
    if not counts_table.applied_batches:
        deliveries.update(counts_table, _call_counts, as_of)
    for batch, batch_df in deliveries.new_batches(counts_table, date.max):
        late_counts = stage(_call_counts(batch_df))
        stage(
            _restate_call_counts(counts_table.read(schema), late_counts, as_of),
            batch_metadata_dir(counts_table, batch) / "restated",
        )
        counts_table.apply(batch, late_counts)

    history_table = AppendTable(root / "restated_calls")
    latest_df = spark.read.schema(_RESTATED_SCHEMA).parquet()
    for batch in counts_table.applied_batches:
        if (
            restated_dir := batch_metadata_dir(counts_table, batch) / "restated"
        ).exists():
            latest_df = spark.read.schema(_RESTATED_SCHEMA).parquet(
                restated_dir.pattern
            )
            history_table.apply(batch, latest_df)
    return latest_df


def roster_changes(stored_df: DataFrame, revised_df: DataFrame) -> DataFrame:
    """Compare two rosters and return every id with its ``change_type``: added, removed or kept."""
    joined_df = stored_df.withColumn("was", F.lit(True)).join(
        revised_df.withColumn("is", F.lit(True)), KEY, "full"
    )
    change_type = (
        F.when(F.col("was").isNull(), "added")
        .when(F.col("is").isNull(), "removed")
        .otherwise("kept")
    )
    return joined_df.select(KEY, change_type.alias("change_type"))


def roster_merge(
    spark: SparkSession,
    source: Source,
    *,
    allocation_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the revised allocation workbooks into the stored roster and return the added, kept and removed ids.

    If no roster is stored yet, it is initialised from ``allocation_rows``. The changes are written
    before the roster is overwritten, and the new roster is derived from them.
    """
    tables = open_tables(spark, source)
    outputs = OutputFolder(spark, output_dir)
    stored_df = outputs.read_feature_table(ROSTER).rows
    if stored_df is None:
        stored_df = outputs.write_table(ROSTER, build_roster(tables))
    with read_allocation_workbooks(
        open_folder(tables, ALLOCATION_FOLDER, allocation_dir)
    ) as workbooks:
        revised_df = allocation_roster(extract_allocation_rows(workbooks, outputs))
        changes = outputs.write_table(
            "roster_changes", roster_changes(stored_df, revised_df)
        )
    outputs.write_table(
        ROSTER, changes.filter(F.col("change_type") != "removed").select(KEY)
    )
    return changes


def _restate_call_counts(
    published_counts: DataFrame, late_counts: DataFrame, as_of: date
) -> DataFrame:
    day = F.col("call_day")
    measures = ("attempts", "connects")
    late_counts = late_counts.filter(day < F.lit(as_of))
    affected_df = published_counts.filter(
        day.isin([row.call_day for row in late_counts.select(day).distinct().collect()])
    )
    renames = {name: f"published_{name}" for name in measures}
    joined_df = late_counts.join(
        affected_df.withColumnsRenamed(renames), [KEY, "call_day"], "left"
    ).fillna(0, list(renames.values()))
    restated_columns = (
        (F.col(name) + F.col(renames[name])).alias(name) for name in measures
    )
    return joined_df.select(KEY, day, *renames.values(), *restated_columns)


def _call_counts(calls: DataFrame) -> DataFrame:
    valid_calls = drop_null_keys(dated_calls(calls), "day")
    return valid_calls.groupBy(KEY, F.col("day").alias("call_day")).agg(
        *call_count_aggregates()
    )


def _aggregate_payments(lines: DataFrame, horizon: date) -> DataFrame:
    date_columns = (
        F.when(F.col(name) >= F.lit(horizon), F.col(name)).alias(name)
        for name in PAYMENT_DATES
    )
    return lines.groupBy(KEY, *date_columns).agg(
        F.sum("amt_payment").cast(TOTAL_TYPE).alias("amt_payment"),
        F.sum("lines").alias("lines"),
        F.max("latest").alias("latest"),
    )


def _advance_horizon(summary_dir: Location, horizon: date) -> None:
    """Write a marker for the first month whose dates the summary retains. Raise if it would move backwards."""
    marker = f"_dates_from={horizon}"
    latest_marker = max(summary_dir.names("_dates_from=????-??-??"), default="")
    if latest_marker > marker:
        raise ConfigurationError(
            f"{summary_dir} no longer holds the dates of {horizon:%B %Y}; use a new folder"
        )
    if latest_marker < marker:
        (summary_dir / marker).create_text("")
