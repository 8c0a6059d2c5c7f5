"""Entry points that run the daily jobs end to end on a folder of tables.

Each call writes its tables to ``output_dir``, or to a scratch folder if none is given, and returns the
last table written. Tables with per-day call columns are stored in wide format and returned with those
columns as arrays, so that the result schema does not depend on the date.

File-based jobs read from the directories ``allocation_dir`` and ``drop_dir`` if given, and otherwise from the
archive table ``drop_files``.

With ``text_ids``, ids are only trimmed of whitespace, so ``0123`` and ``123`` are different customers.
``date_formats`` are fallbacks, tried in order when the default formats fail; see ``functions.parsing.parse_with_format``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.features.calls import get_month_calls, with_day_arrays, drop_day_columns
from duebook.features.comments import filter_month_comments
from duebook.features.logins import filter_in_collections, filter_month_logins
from duebook.features.master import build_master_view
from duebook.features.payments import payment_lines
from duebook.features.tickets import filter_valid_tickets
from duebook.functions.aggregates import total
from duebook.functions.dates import through_date
from duebook.functions.keys import KEY
from duebook.operators.columns import drop_null_keys, union_by_name, with_clean_key
from duebook.period import DEFAULT_AS_OF, ONE_DAY, month_start
from duebook.plans.daily_run import JOB_FEEDS, JOB_TABLES, ROSTER, DailyRun
from duebook.sources.folders import ALLOCATION_FOLDER, DROP_FOLDER, open_folder
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Source, Tables, open_tables

# The column that records when each feed's rows became available.
KNOWN_AT_COLUMNS = {
    "device_login_logs": "create_date",
    "ts_tickets": "create_date",
    "collection_comment_data": "create_date",
    "payment_rows": "loaded_at",
    "ivr_calls": "loaded_at",
}


def allocation_roster(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Build the roster of distinct, normalised customer ids from the allocation sheet rows."""
    return _run_with_roster(
        _build_daily_run(spark, source, DEFAULT_AS_OF, output_dir, text_ids),
        "allocation",
    )


def allocation_roster_from_workbooks(
    spark: SparkSession,
    source: Source,
    *,
    allocation_dir: str | None = None,
    output_dir: str | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Build the roster from the allocation workbooks, detecting each one's id column by its header."""
    pipeline = _build_daily_run(spark, source, DEFAULT_AS_OF, output_dir, text_ids)
    return _run_with_roster(
        _with_allocation_folder(pipeline, allocation_dir), "allocation"
    )


def login_features(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Return whether and when each allocated customer last logged in to the app this month."""
    return _run_with_roster(
        _build_daily_run(spark, source, as_of, output_dir, text_ids), "app_login"
    )


def ticket_features(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Return the channel and age bucket of each allocated customer's latest support ticket."""
    return _run_with_roster(
        _build_daily_run(spark, source, as_of, output_dir, text_ids), "tickets"
    )


def payment_features(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    text_ids: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return this month's payment total and count, and the latest payment date, for each allocated customer."""
    return _run_with_roster(
        _build_daily_run(spark, source, as_of, output_dir, text_ids, date_formats),
        "payments",
    )


def payment_features_from_folder(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    drop_dir: str | None = None,
    output_dir: str | None = None,
    text_ids: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Build the payment features directly from the CSV and workbook exports in the drop folder."""
    pipeline = _build_daily_run(
        spark, source, as_of, output_dir, text_ids, date_formats
    )
    return _run_with_roster(_with_drop_folder(pipeline, drop_dir), "payments")


def comment_features(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Summarise this month's agent comments for each allocated customer."""
    return _run_with_roster(
        _build_daily_run(spark, source, as_of, output_dir, text_ids), "comments"
    )


def ivr_features(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    text_ids: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return each allocated customer's call attempts and connects by day of the month, with totals."""
    return with_day_arrays(
        _run_with_roster(
            _build_daily_run(spark, source, as_of, output_dir, text_ids, date_formats),
            "ivr",
        ),
        as_of,
    )


def ivr_features_all_attempts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    text_ids: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Build the call features using whichever timestamp each call has, so unanswered calls are included."""
    pipeline = replace(
        _build_daily_run(spark, source, as_of, output_dir, text_ids, date_formats),
        call_date_mode="row",
    )
    return with_day_arrays(_run_with_roster(pipeline, "ivr"), as_of)


def ivr_features_from_folder(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    drop_dir: str | None = None,
    output_dir: str | None = None,
    text_ids: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Build the call features directly from the dialer exports in the drop folder."""
    pipeline = _with_drop_folder(
        _build_daily_run(spark, source, as_of, output_dir, text_ids, date_formats),
        drop_dir,
    )
    return with_day_arrays(_run_with_roster(pipeline, "ivr"), as_of)


def customer_master(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    text_ids: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Join the roster and the five feeds' features into the wide master table used by the team."""
    return with_day_arrays(
        _build_daily_run(
            spark, source, as_of, output_dir, text_ids, date_formats
        ).run()["master"],
        as_of,
    )


def daily_run(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    allocation_dir: str | None = None,
    drop_dir: str | None = None,
    output_dir: str | None = None,
    resume: bool = False,
    text_ids: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Run all seven jobs, reading the roster, payments and calls from the delivered files.

    ``python -m duebook daily`` is the CLI equivalent, and maps each failure type to an exit code.
    """
    pipeline = _build_daily_run(
        spark, source, as_of, output_dir, text_ids, date_formats
    )
    pipeline = _with_drop_folder(
        _with_allocation_folder(pipeline, allocation_dir), drop_dir
    )
    return with_day_arrays(pipeline.run(resume=resume)["master"], as_of)


def master_partial_refresh(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    job: str = "payments",
    text_ids: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Rerun one feed's job for ``as_of`` and rebuild the master, leaving the other tables unchanged.

    If the output folder has no roster yet, it is first backfilled with the previous day's tables.
    """
    pipeline = _build_daily_run(
        spark, source, as_of, output_dir, text_ids, date_formats
    )
    if not pipeline.outputs.location(ROSTER).exists():
        replace(pipeline, as_of=as_of - ONE_DAY).run(["allocation", *JOB_FEEDS])
    return drop_day_columns(pipeline.run([job, "master"])["master"])


def month_end_master(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a point-in-time snapshot of the master at the end of the month before ``as_of``.

    Data that arrived later is excluded. Tables are written to ``snapshots/<snapshot date>`` in the output
    folder, so the current master is untouched.
    """
    snapshot_date = month_start(as_of) - ONE_DAY
    snapshot_dir = OutputFolder(spark, output_dir).root / f"snapshots/{snapshot_date}"
    pipeline = _build_daily_run(
        spark,
        filter_tables_as_of(open_tables(spark, source), snapshot_date),
        snapshot_date,
        snapshot_dir.path,
    )
    return drop_day_columns(pipeline.run()["master"])


def filter_tables_as_of(tables: Tables, day: date) -> Tables:
    """Return ``tables`` with each feed filtered to the rows available by the end of ``day``."""
    filtered_feeds = {
        name: tables[name].filter(through_date(F.col(column), day))
        for name, column in KNOWN_AT_COLUMNS.items()
    }
    return tables.replacing(**filtered_feeds)


def features_without_roster(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Merge the five feeds' features for every customer in any feed, without using a roster."""
    return build_master_view(open_tables(spark, source), as_of, roster=None)


def stage_counts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all seven jobs and write an audit table of how many rows each one read, used and wrote.

    A row counts as used if it has an id and passes the job's own filter, whether or not it is on the roster.
    """
    pipeline = _build_daily_run(spark, source, as_of, output_dir)
    output_dfs = pipeline.run()
    tables = pipeline.tables
    rows_written = pipeline.outputs.rows_written
    input_dfs = {"allocation": tables["allocation_rows"]} | {
        job: tables[feed] for job, feed in JOB_FEEDS.items()
    }
    login_counts = (
        filter_month_logins(input_dfs["app_login"], as_of)
        .groupBy(KEY)
        .agg(F.count("*").alias("rows_used"))
    )
    filtered_dfs = {
        "allocation": drop_null_keys(with_clean_key(input_dfs["allocation"])),
        "tickets": filter_valid_tickets(input_dfs["tickets"]),
        "payments": payment_lines(input_dfs["payments"]),
        "comments": filter_month_comments(input_dfs["comments"], as_of),
        "ivr": get_month_calls(input_dfs["ivr"], as_of),
    }
    input_dfs["master"] = filtered_dfs["master"] = output_dfs["allocation"]

    def select_metrics(stage: str, df: DataFrame, **metrics: object) -> DataFrame:
        return df.select(
            F.lit(stage).alias("stage"),
            *(F.lit(value).alias(name) for name, value in metrics.items()),
        )

    single_row_df = spark.range(1, numPartitions=1)
    metric_dfs = [
        *(select_metrics(stage, df, rows_read=1) for stage, df in input_dfs.items()),
        *(select_metrics(stage, df, rows_used=1) for stage, df in filtered_dfs.items()),
        select_metrics(
            "app_login",
            filter_in_collections(login_counts, tables["collection_view"]),
            rows_used=F.col("rows_used"),
        ),
        *(
            select_metrics(
                stage,
                single_row_df,
                rows_written=rows_written[JOB_TABLES[stage]],
                columns_written=len(df.columns),
            )
            for stage, df in output_dfs.items()
        ),
    ]
    audit_df = (
        union_by_name(metric_dfs)
        .groupBy("stage")
        .agg(
            *(
                total(name).alias(name)
                for name in ("rows_read", "rows_used", "rows_written")
            ),
            F.max("columns_written").alias("columns_written"),
        )
    )
    return pipeline.outputs.write_table("stage_counts", audit_df)


def _build_daily_run(
    spark: SparkSession,
    source: Source,
    as_of: date,
    output_dir: str | None,
    text_ids: bool = False,
    date_formats: Sequence[str] = (),
) -> DailyRun:
    tables = open_tables(spark, source)
    outputs = OutputFolder(spark, output_dir)
    return DailyRun(
        tables, outputs, as_of, text_ids=text_ids, date_formats=date_formats
    )


def _with_allocation_folder(pipeline: DailyRun, path: str | None) -> DailyRun:
    return replace(
        pipeline,
        allocation_folder=lambda: open_folder(pipeline.tables, ALLOCATION_FOLDER, path),
    )


def _with_drop_folder(pipeline: DailyRun, path: str | None) -> DailyRun:
    return replace(
        pipeline, drop_folder=lambda: open_folder(pipeline.tables, DROP_FOLDER, path)
    )


def _run_with_roster(pipeline: DailyRun, job: str) -> DataFrame:
    return pipeline.run(["allocation", job])[job]
