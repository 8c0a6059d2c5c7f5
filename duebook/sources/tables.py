"""Look up the jobs' input tables by name, regardless of their source."""

from __future__ import annotations

from collections.abc import Callable
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from duebook.errors import ConfigurationError, MissingInputError
from duebook.sources.filesystem import Location

TableProvider = DataFrame | Callable[[], DataFrame]

# Process files regardless of their age, and limit the micro-batch size when catching up on a backlog.
READ_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": str(256 * 2**30)}


class Tables:
    """Input tables by name, resolved from keyword arguments first and then from ``<folder>/<name>.parquet``.

    Each provider is a DataFrame or a function that returns one. Functions are called lazily on first
    access, so that a job connects only to the systems it reads from.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike | None = None,
        **providers: TableProvider,
    ):
        self.spark = spark
        self.folder = folder
        self._supplied = providers
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            provider = self._supplied.get(
                name, lambda: self.spark.read.parquet(self._locate(name).pattern)
            )
            self._opened[name] = (
                provider if isinstance(provider, DataFrame) else provider()
            )
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return name in self._supplied or (
            self.folder is not None and self._place_of(name).exists()
        )

    def replacing(self, **overrides: TableProvider) -> Tables:
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self.folder, **{**self._supplied, **overrides})

    def stream(self, name: str) -> DataFrame:
        """Return the supplied streaming DataFrame, or a file stream over the table's Parquet files."""
        df = self[name]
        if df.isStreaming:
            return df
        if name in self._supplied:
            raise ConfigurationError(
                f"the table {name} was supplied as a fixed table and can't be watched"
            )
        location = self._locate(name)
        stream_path = location.pattern
        if location.is_file():
            # Spark's file stream source accepts folders and glob patterns, but not the literal path of a single file.
            stream_path = stream_path.removesuffix("parquet") + "{parquet}"
        return (
            self.spark.readStream.options(**READ_STREAM_OPTIONS)
            .schema(df.schema)
            .parquet(stream_path)
        )

    def _locate(self, name: str) -> Location:
        if self.folder is None:
            raise MissingInputError(
                f"the table {name} was not supplied, and there is no folder of tables"
            )
        location = self._place_of(name)
        if not location.exists():
            raise MissingInputError(f"the table {name} was not found at {location}")
        return location

    def _place_of(self, name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{name}.parquet")


Source = Tables | str | PathLike


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Wrap a folder of Parquet tables in :class:`Tables`, or return an existing instance unchanged."""
    return source if isinstance(source, Tables) else Tables(spark, source)
