"""Parquet tables with exactly-once writes of named batches, for incremental and streaming jobs.

Each batch is written to a new folder, then committed by a small manifest file that lists the table's active
folders. A failure before the commit leaves the previous version in use, and a replayed batch is detected
by its id. Files are never modified in place. A table supports only one writer at a time.

A run deletes the superseded folders that it wrote itself, after a grace period for in-flight readers.
It never deletes another run's folders; ``superseded_folders`` lists them for separate cleanup.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Literal
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.errors import MissingInputError
from duebook.sources.filesystem import Location, NewFolder

log = logging.getLogger(__name__)

# Reduces rows to one per key. The result must not depend on how the rows are split into batches.
Combiner = Callable[[DataFrame], DataFrame]

READER_GRACE_SECONDS = 6 * 3600
MERGE_EVERY = 8


@dataclass(frozen=True)
class KeyedCombiner:
    """A combiner stored in the table's commit metadata, so that readers can merge on read.

    ``sum`` and ``max`` aggregate each value column. ``latest`` keeps the row with the greatest ``order`` values.
    """

    how: Literal["sum", "max", "latest"]
    keys: Sequence[str]
    order: Sequence[str] = ()

    def __call__(self, rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy(*self.keys)
        value_cols = {
            name: dtype
            for name, dtype in rows.dtypes
            if name not in (*self.keys, *self.order)
        }
        if self.how == "latest":
            latest_rows = grouped.agg(
                F.max(F.struct(*self.order, *value_cols)).alias("newest")
            )
            return latest_rows.select(*self.keys, "newest.*").select(rows.columns)
        agg_func = {"sum": F.sum, "max": F.max}[self.how]
        return grouped.agg(
            *(
                agg_func(name).cast(dtype).alias(name)
                for name, dtype in value_cols.items()
            )
        )


class AppendTable:
    """An append-only table. Each batch is reduced with ``combine`` before it is written."""

    def __init__(self, location: Location, combine: Combiner = lambda rows: rows):
        self.location = location
        self._combine = combine
        self._commits = location / "_commits"
        self._folders: list[str] = []
        self._schema: StructType | None = None
        self._merge_on_read: KeyedCombiner | None = None
        # Maps each folder written by this instance to the last time it was part of the table.
        self._written: dict[NewFolder, float] = {}
        commits = self._commits.names("*.json")
        self.applied_batches = [
            unquote(name.removesuffix(".json").partition("-")[2]) for name in commits
        ]
        if commits:
            manifest = json.loads((self._commits / commits[-1]).read_text())
            self._folders = manifest["folders"]
            self._schema = StructType.fromJson(manifest["schema"])
            self._merge_on_read = manifest["merge_on_read"] and KeyedCombiner(
                **manifest["merge_on_read"]
            )

    def apply(self, batch_id: str, rows: DataFrame) -> bool:
        """Write and commit a batch idempotently. Returns True if it is new, or False if its id is already committed."""
        if batch_id in self.applied_batches:
            log.info("%s already holds batch %s", self.location, batch_id)
            return False
        folders = self._folders_with(rows)
        schema = self._combine(rows).schema
        commit = (
            self._commits
            / f"{len(self.applied_batches):010d}-{quote(batch_id, safe='')}.json"
        )
        merge_spec = self._merge_on_read and asdict(self._merge_on_read)
        commit.create_text(
            json.dumps(
                {
                    "folders": folders,
                    "schema": schema.jsonValue(),
                    "merge_on_read": merge_spec,
                }
            )
        )
        self._tidy(in_use=[*self._folders, *folders])
        self._folders, self._schema = folders, schema
        self.applied_batches.append(batch_id)
        log.info("applied batch %s to %s", batch_id, self.location)
        return True

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Return a snapshot that later batches don't affect. ``schema`` is used only if the table has no batches."""
        rows = self._read(self._folders, schema)
        return (
            self._merge_on_read(rows)
            if self._merge_on_read and len(self._folders) > 1
            else rows
        )

    def superseded_folders(self) -> list[Location]:
        """Return the data folders that the table no longer references."""
        active_names = {folder.partition("/")[0] for folder in self._folders}
        return [
            self.location / name
            for name in self.location.names("[0-9]*-*")
            if name not in active_names
        ]

    def _folders_with(self, rows: DataFrame) -> list[str]:
        """Write a batch, and return the folders that make up the table once it is committed."""
        return [*self._folders, self._write(self._combine(rows))]

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        folder = NewFolder(self.location, f"{len(self.applied_batches):010d}")
        rows.write.parquet(folder.path, mode="append", partitionBy=partition_by)
        self._written[folder] = time.monotonic()
        return folder.name

    def _tidy(self, in_use: list[str]) -> None:
        active_names = {folder.partition("/")[0] for folder in in_use}
        now = time.monotonic()
        for folder, last_used in list(self._written.items()):
            if folder.name in active_names:
                self._written[folder] = now
            elif now - last_used >= READER_GRACE_SECONDS:
                folder.remove()
                del self._written[folder]

    def _read(
        self, folders: list[str], schema: StructType | str | None = None
    ) -> DataFrame:
        schema = self._schema or schema
        if schema is None:
            raise MissingInputError(f"no batch has been stored in {self.location}")
        reader = self.location.spark.read.schema(schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(
            *(f"{self.location.pattern}/{folder}" for folder in folders)
        )


class KeyedTable(AppendTable):
    """A table with one row per key, where each batch is applied as an upsert.

    Each batch is written to its own folder. An older folder is compacted with the newer ones only when their total
    size reaches its own and there are at least ``merge_every`` folders to merge. Write cost therefore scales with the
    size of the changes, and a row is rewritten about once each time the table doubles. A :class:`KeyedCombiner` is
    applied on read; with any other combiner, readers must handle multiple rows per key.
    """

    def __init__(
        self, location: Location, combine: Combiner, merge_every: int = MERGE_EVERY
    ):
        super().__init__(location, combine)
        self._merge_every = merge_every
        self._merge_on_read = combine if isinstance(combine, KeyedCombiner) else None

    def _folders_with(self, rows: DataFrame) -> list[str]:
        folders = super()._folders_with(rows)
        min_folders = max(self._merge_every, 2)
        if len(folders) >= min_folders:
            sizes = [(self.location / folder).size() for folder in folders]
            for start in range(len(folders) - min_folders + 1):
                if sizes[start] <= sum(sizes[start + 1 :]):
                    return [
                        *folders[:start],
                        self._write(self._combine(self._read(folders[start:]))),
                    ]
        return folders


class DailyTable(AppendTable):
    """A keyed table partitioned by day. A batch rewrites only the partitions that it has rows for."""

    def __init__(self, location: Location, combine: Combiner, day: str):
        super().__init__(location, combine)
        self._day = day

    def _folders_with(self, rows: DataFrame) -> list[str]:
        existing = {folder.rpartition("/")[2]: folder for folder in self._folders}
        incoming = self._write_days(rows)
        overlapping = [
            paths[day]
            for day in sorted(existing.keys() & incoming.keys())
            for paths in (existing, incoming)
        ]
        merged = self._write_days(self._read(overlapping)) if overlapping else {}
        return sorted((existing | incoming | merged).values())

    def _write_days(self, rows: DataFrame) -> dict[str, str]:
        # Range partitioning keeps the file count low for small days while splitting large days across tasks.
        by_day = self._combine(rows).withColumn("stored_day", F.col(self._day))
        folder = self._write(
            by_day.repartitionByRange("stored_day", *rows.columns), "stored_day"
        )
        return {
            day: f"{folder}/{day}"
            for day in (self.location / folder).names("stored_day=*")
        }


def read_batch_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed rows of an incremental or streaming table, even while another application writes to it."""
    return AppendTable(Location(spark, path)).read()
