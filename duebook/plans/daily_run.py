"""The seven daily jobs: the roster, five feature tables and the master.

Jobs exchange results as Parquet tables in a shared output folder, so each can run independently.
The master is compiled from the tables currently in that folder.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame

from duebook.errors import MissingInputError, RowCountError
from duebook.features.calls import DateMode, ivr_features
from duebook.features.comments import build_comment_features
from duebook.features.logins import build_login_features
from duebook.features.outcomes import CommentLabels, OutcomeRanking
from duebook.features.payments import payment_features
from duebook.features.roster import allocation_roster
from duebook.features.tickets import TICKETS_SINCE, build_ticket_features
from duebook.functions.keys import KEY
from duebook.operators.columns import drop_null_keys, with_text_ids
from duebook.operators.joins import attach_features
from duebook.plans.file_loads import (
    SUMMARISED_COLUMNS,
    extract_allocation_rows,
    read_allocation_workbooks,
    delivered_feed,
)
from duebook.session import run_concurrently
from duebook.sources.feeds import with_date_formats
from duebook.sources.files import DecodedFolder
from duebook.sources.layouts import CALLS, PAYMENTS
from duebook.sources.outputs import OutputFolder, StoredTable
from duebook.sources.tables import Tables

log = logging.getLogger(__name__)

# Output table for each job, in the order the tables are joined into the master.
JOB_TABLES = {
    "allocation": "allocation_customer_ids",
    "app_login": "app_login",
    "tickets": "tickets_data",
    "payments": "payments_data",
    "comments": "comments_report",
    "ivr": "ivr_data",
    "master": "master_compiled",
}
JOBS = tuple(JOB_TABLES)
# Input feed for each feature job.
JOB_FEEDS = {
    "app_login": "device_login_logs",
    "tickets": "ts_tickets",
    "payments": "payment_rows",
    "comments": "collection_comment_data",
    "ivr": "ivr_calls",
}
# File layouts for the jobs that can read their feed from the drop folder.
JOB_LAYOUTS = {"payments": PAYMENTS, "ivr": CALLS}
ROSTER = JOB_TABLES["allocation"]
MASTER = JOB_TABLES["master"]

# Lists a folder as a DataFrame of files. Called lazily, only if a job needs the folder.
FolderLoader = Callable[[], DataFrame]


@dataclass(frozen=True)
class DailyRun:
    """The daily jobs for one reporting date.

    If ``allocation_folder`` is set, the roster is built from its workbooks instead of ``allocation_rows``. If
    ``drop_folder`` is set, payments and calls are read from its exports instead of their tables. ``text_ids``
    preserves leading zeros in ids. ``date_formats`` are fallbacks for payment and call dates that the default
    formats cannot parse.
    """

    tables: Tables
    outputs: OutputFolder
    as_of: date
    allocation_folder: FolderLoader | None = None
    drop_folder: FolderLoader | None = None
    tickets_since: date = TICKETS_SINCE
    call_date_mode: DateMode = "column"
    text_ids: bool = False
    date_formats: Sequence[str] = ()

    def run(
        self, jobs: Collection[str] = JOBS, resume: bool = False
    ) -> dict[str, DataFrame]:
        """Run the roster job, then the feature jobs concurrently, then the master job. Return each job's output.

        Every job overwrites its table, so an interrupted run is safe to restart. With ``resume``, tables
        completed by the last run for this date are reused.
        """
        if unknown_jobs := set(jobs) - set(JOBS):
            raise ValueError(
                f"unknown jobs {sorted(unknown_jobs)}; the jobs are {JOBS}"
            )
        run_id, completed_jobs = self._last_run() if resume else (None, set())
        run_id = run_id or f"{self.as_of} {uuid4().hex}"
        pending_jobs = [
            job for job in JOBS if job in jobs and job not in completed_jobs
        ]
        results = {}

        def mark_complete(job: str, df: DataFrame) -> None:
            self.outputs.stamp(JOB_TABLES[job], run_id)
            results[job] = df

        if "allocation" in pending_jobs:
            mark_complete("allocation", self._write_roster())
        if feature_jobs := [job for job in pending_jobs if job in JOB_FEEDS]:
            roster = self._stored_roster()
            decode_lock = Lock()
            with ExitStack() as stack:
                tables = self._tables_with_drops(stack, feature_jobs)
                write_features = partial(
                    self._write_features,
                    tables=tables,
                    roster=roster,
                    decoding=decode_lock,
                )
                run_concurrently(
                    tables.spark,
                    lambda job: mark_complete(job, write_features(job)),
                    feature_jobs,
                )
        if "master" in pending_jobs:
            mark_complete("master", compile_master(self.outputs, self.text_ids))
        return results

    def _last_run(self) -> tuple[str | None, set[str]]:
        """Return the id and completed jobs of the run that wrote the roster, if it was for this date."""
        run_id = self.outputs.stamp_of(ROSTER)
        if run_id is None or not run_id.startswith(str(self.as_of)):
            return None, set()
        completed_jobs = {
            "allocation",
            *(
                job
                for job in JOB_FEEDS
                if self.outputs.stamp_of(JOB_TABLES[job]) == run_id
            ),
        }
        log.info(
            "resuming the run for %s; keeping the tables of %s",
            self.as_of,
            sorted(completed_jobs),
        )
        return run_id, completed_jobs

    def _write_roster(self) -> DataFrame:
        with ExitStack() as stack:
            if self.allocation_folder is None:
                allocations = self.tables["allocation_rows"]
            else:
                workbooks = stack.enter_context(
                    read_allocation_workbooks(self.allocation_folder())
                )
                allocations = extract_allocation_rows(workbooks, self.outputs)
            roster = self.outputs.write_table(
                ROSTER, allocation_roster(allocations, self.text_ids)
            )
            log.info(
                "read %d allocation rows and wrote %d ids",
                allocations.count(),
                self.outputs.rows_written[ROSTER],
            )
        return roster

    def _stored_roster(self) -> DataFrame | None:
        stored = self.outputs.read_feature_table(ROSTER, self.text_ids)
        if stored.problem:
            log.warning(
                "no roster was found (%s); keeping the customers of each feed",
                stored.problem,
            )
        return stored.rows

    def _tables_with_drops(self, stack: ExitStack, jobs: Collection[str]) -> Tables:
        """Return the feature jobs' input tables. The drop folder is decoded once for both payments and calls."""
        layouts = {
            JOB_FEEDS[job]: layout for job, layout in JOB_LAYOUTS.items() if job in jobs
        }
        if self.drop_folder is None or not layouts:
            return self.tables
        required_columns = {
            layout: SUMMARISED_COLUMNS[layout] for layout in layouts.values()
        }
        exports = stack.enter_context(
            DecodedFolder(self.drop_folder(), needs=required_columns)
        )
        loaders = {
            feed: partial(delivered_feed, exports, layout, self.outputs)
            for feed, layout in layouts.items()
        }
        return self.tables.replacing(**loaders)

    def _as_read(self, df: DataFrame, key: str = KEY) -> DataFrame:
        """Apply this run's id and date parsing options to an input DataFrame."""
        df = with_date_formats(df, self.date_formats)
        return with_text_ids(df, key) if self.text_ids and key in df.columns else df

    def _write_features(
        self, job: str, tables: Tables, roster: DataFrame | None, decoding: Lock
    ) -> DataFrame:
        # Opening the first file-based feed decodes the drop folder. The lock makes the other feed wait; otherwise
        # Spark would decode the same files again on other executors.
        with decoding if job in JOB_LAYOUTS else nullcontext():
            feed_df = self._as_read(
                tables[JOB_FEEDS[job]], "user_id" if job == "tickets" else KEY
            )
        match job:
            case "app_login":
                features = build_login_features(
                    feed_df,
                    self._as_read(tables["collection_view"]),
                    self.as_of,
                    roster,
                )
            case "tickets":
                features = build_ticket_features(
                    feed_df, self.as_of, roster, self.tickets_since
                )
            case "payments":
                features = payment_features(feed_df, self.as_of, roster)
            case "comments":
                labels = CommentLabels(tables, staged=True)
                features = build_comment_features(
                    feed_df, labels, self.as_of, roster, OutcomeRanking.of(tables)
                )
            case _:
                features = ivr_features(
                    feed_df, self.as_of, roster, self.call_date_mode
                )
        if feed_df.isEmpty():
            log.warning("the feed %s is empty", JOB_FEEDS[job])
        return self.outputs.write_table(JOB_TABLES[job], features)


def compile_master(outputs: OutputFolder, text_ids: bool = False) -> DataFrame:
    """Join the stored feature tables to the stored roster, regardless of freshness, and write the master.

    A feature table is logged and skipped if it is missing, partially written or empty, lacks the join key, or has
    conflicting rows for an id. The master is published only if it has exactly one row per roster id.
    """
    stored_tables = dict(_read_usable_tables(outputs, text_ids))
    if ROSTER not in stored_tables:
        raise MissingInputError(
            f"the roster in {outputs.root} is missing or empty; run the allocation job first"
        )
    roster = drop_null_keys(stored_tables.pop(ROSTER)).select(KEY).distinct()
    customer_count = roster.count()

    def join_and_write(tables: dict[str, DataFrame]) -> DataFrame:
        master, column_counts = roster, {}
        for name, df in tables.items():
            # Force a sort-merge join: feature tables have as many rows as the roster, but compress so well that
            # Spark would treat them as small enough to broadcast.
            master = attach_features(master, [df.hint("merge")])
            column_counts[name] = len(master.columns)
        written_df = outputs.write_table(MASTER, master, expected_rows=customer_count)
        for name, column_count in column_counts.items():
            log.info(
                "with %s the master has %d rows and %d columns",
                name,
                customer_count,
                column_count,
            )
        return written_df

    # Tables written by this library have unique ids, so check for duplicates only after a row count mismatch.
    try:
        return join_and_write(stored_tables)
    except RowCountError:
        return join_and_write(dict(_filter_unique_key_tables(stored_tables)))


def _filter_unique_key_tables(
    tables: dict[str, DataFrame],
) -> Iterator[tuple[str, DataFrame]]:
    for name, df in tables.items():
        deduplicated_df = drop_null_keys(df).distinct()
        if (
            duplicate := deduplicated_df.groupBy(KEY)
            .count()
            .filter("count > 1")
            .first()
        ):
            log.warning(
                "skipping the table %s: it has different rows for the id %s",
                name,
                duplicate[KEY],
            )
        else:
            yield name, deduplicated_df


def _read_usable_tables(
    outputs: OutputFolder, text_ids: bool
) -> Iterator[tuple[str, DataFrame]]:
    def read_table(name: str) -> StoredTable:
        table = outputs.read_feature_table(name, text_ids)
        return (
            StoredTable(problem="empty")
            if table.problem is None and table.rows.isEmpty()
            else table
        )

    table_names = [name for name in JOB_TABLES.values() if name != MASTER]
    for name, table in zip(
        table_names, run_concurrently(outputs.spark, read_table, table_names)
    ):
        if table.problem:
            log.warning("skipping the table %s: it is %s", name, table.problem)
        else:
            yield name, table.rows
