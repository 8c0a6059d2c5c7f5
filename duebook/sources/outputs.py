"""The output folder of Parquet tables that jobs write and downstream jobs read."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.errors import RowCountError
from duebook.functions.keys import KEY
from duebook.operators.columns import with_clean_key, with_text_ids
from duebook.sources.filesystem import Location
from duebook.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_RUN_MARKER = "_RUN"
_STANDBY = "_standby"
_READY = "_ready"


@dataclass(frozen=True)
class StoredTable:
    """A per-customer table read from the output folder, or the reason it can't be used."""

    rows: DataFrame | None = None
    problem: str | None = None


class OutputFolder:
    """Tables stored as ``<folder>/<name>.parquet``.

    Without a path, a scratch folder is used and deleted when the application exits. A table is written to a staging
    location and swapped in once complete; the previous version stays in ``_standby`` until the next write.
    ``rows_written`` holds the row count of each table written through this instance.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = (
            create_scratch_folder(spark) if path is None else Location(spark, path)
        )
        self.rows_written: dict[str, int] = {}

    def location(self, name: str) -> Location:
        return self.root / f"{name}.parquet"

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        expected_rows: int | None = None,
    ) -> DataFrame:
        """Replace a table, log its size and read it back.

        If the write fails or the row count differs from ``expected_rows``, the existing table is left unchanged.
        """

        def write_and_validate(target: Location) -> None:
            row_count = self._write(target, df, partition_by)
            if expected_rows not in (None, row_count):
                raise RowCountError(
                    f"{name} would have {row_count} rows instead of {expected_rows}"
                )
            self.rows_written[name] = row_count

        self._replace(f"{name}.parquet", write_and_validate)
        return self._stored(name, self.location(name), df)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Replace the folder ``<name>.csv`` with CSV files that each have a header row."""
        self._replace(
            f"{name}.csv",
            lambda target: df.write.csv(
                target.path, "overwrite", header=True, escape='"'
            ),
        )

    def overwrite_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in place, without retaining the previous version, and read it back."""
        self.rows_written[name] = self._write(self.location(name), df)
        return self._stored(name, self.location(name), df)

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite) and return the whole table."""
        self.rows_written[name] = self._write(
            self.location(name), df, partition_by, "dynamic"
        )
        return self._stored(name, self.location(name), df)

    def write_day(self, name: str, day: date, df: DataFrame) -> DataFrame:
        """Replace one ``reporting_day`` partition, even if ``df`` is empty, and read that partition back."""
        path = f"{name}.parquet/reporting_day={day}"
        self._replace(
            path,
            lambda target: self.rows_written.update({name: self._write(target, df)}),
        )
        return self._stored(name, self.root / path, df)

    def _replace(self, path: str, write: Callable[[Location], None]) -> None:
        """Write to a table's standby location and, on success, swap it with the current version."""
        current = self.root / path
        standby = self.root / _STANDBY / path
        ready = self.root / _READY / path

        def swap_versions() -> None:
            if current.exists():
                current.move_to(standby)
            ready.move_to(current)

        if ready.exists():
            # Finish a swap that was interrupted in a previous run.
            swap_versions()
        write(standby)
        standby.move_to(ready)
        swap_versions()

    def _write(
        self,
        target: Location,
        df: DataFrame,
        partition_by: str | None = None,
        mode: str = "static",
    ) -> int:
        options = {
            "partitionOverwriteMode": mode,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        df.write.options(**options).parquet(
            target.path, mode="overwrite", partitionBy=partition_by
        )
        # Counting Parquet rows reads only the file footers.
        return self.spark.read.schema(df.schema).parquet(target.pattern).count()

    def _stored(self, name: str, location: Location, df: DataFrame) -> DataFrame:
        log.info(
            "%s holds %d rows and %d columns",
            location,
            self.rows_written[name],
            len(df.columns),
        )
        return self.spark.read.schema(df.schema).parquet(location.pattern)

    def read_feature_table(self, name: str, text_ids: bool = False) -> StoredTable:
        """Read a per-customer table with its IDs as normalized strings; see :func:`with_text_ids` for ``text_ids``.

        A folder must have Spark's ``_SUCCESS`` marker, so partial output from an interrupted write is
        never used. A single Parquet file, as written by other tools, needs no marker.
        """
        location = self.location(name)
        if not location.exists():
            return StoredTable(problem="missing")
        if not (location.is_file() or (location / _SUCCESS_MARKER).exists()):
            return StoredTable(problem="half-written")
        df = self.spark.read.parquet(location.pattern)
        if KEY not in df.columns:
            return StoredTable(problem="keyless")
        return StoredTable(with_text_ids(df) if text_ids else with_clean_key(df))

    def stamp(self, name: str, run_id: str) -> None:
        """Record which run wrote a table. The marker is in the table's folder, so replacing the table clears it."""
        (self.location(name) / _RUN_MARKER).create_text(run_id)

    def stamp_of(self, name: str) -> str | None:
        """Return the ID of the run that wrote a table, or None if there is no run marker."""
        marker = self.location(name) / _RUN_MARKER
        return marker.read_text() if marker.exists() else None
