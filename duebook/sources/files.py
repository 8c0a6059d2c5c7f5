"""Read CSV and workbook exports as Spark DataFrames.

Executors read and decode each file in a folder independently, so a corrupt file loses only its own rows. The decoder
prunes columns that the job doesn't need. Header matching and cell extraction are then done with Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from duebook.functions.keys import KEY
from duebook.operators.columns import union_by_name
from duebook.sources import csv_pieces, csv_text, decoding, workbook
from duebook.sources.decoding import (
    CHUNK_SCHEMA,
    READABLE,
    TOO_WIDE_REASON,
    UNREADABLE,
    CellSelection,
)
from duebook.sources.folders import ALL_FORMATS, extension, is_visible
from duebook.sources.layouts import Layout, distinct_headers, first_position
from duebook.sources.scratch import stage

IGNORED = "ignored"
UNSUPPORTED = "unsupported"
NO_KEY = "no_key"
LOADED = "loaded"

# Unarchived CSV files over twice this size are read in parallel, in splits of this size. Workbooks (a single zip
# stream) and archived files (a single Parquet value) are not splittable.
PIECE_BYTES = 16 * 2**20
_TASK_BYTES = 128 * 2**20
_MAX_READERS_PER_PART = 4

# Pickle the decoder modules by value so executors don't need this package installed.
for _module in (csv_pieces, csv_text, decoding, workbook):
    cloudpickle.register_pickle_by_value(_module)


class DecodedFolder:
    """The decoded files of a folder.

    Use it as a context manager to cache the decoded data when computing several results. ``needs`` maps each layout to
    its required columns; if omitted, all columns are kept. :meth:`column_fill` requires ``count_filled`` but doesn't
    need any columns selected.
    """

    def __init__(
        self,
        files: DataFrame,
        formats: Mapping[str, str] = ALL_FORMATS,
        needs: Mapping[Layout, Sequence[str]] | None = None,
        count_filled: bool = False,
        piece_bytes: int | None = None,
    ):
        self._needs = needs
        hints = (
            None
            if needs is None
            else [
                (layout.hints([KEY]), layout.hints(cols))
                for layout, cols in needs.items()
            ]
        )
        files = _prefilter_by_name(files, formats)
        selection = CellSelection(hints, count_filled)
        if "store" in files.columns:
            self._chunks = _decode_listed(files, selection, piece_bytes or PIECE_BYTES)
        else:
            self._chunks = _decode_archived(files, selection)

    def __enter__(self) -> DecodedFolder:
        self._chunks.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._chunks.unpersist()

    def files(self) -> DataFrame:
        """Return one row per file with its ``status``, ``reason``, ``header`` and ``data_rows`` count."""
        return self._chunks.where(F.col("first_row_no") == 1).drop(
            "first_row_no", "columns", "filled", "rows"
        )

    def manifest(self, layout: Layout) -> DataFrame:
        """Return each file's load status and reason when the folder is read with ``layout``."""
        status = load_status(layout)
        reason = F.when(status == NO_KEY, f"no id column for {layout.name}").otherwise(
            F.col("reason")
        )
        return self.files().select(
            "file_path", status.alias("status"), reason.alias("reason")
        )

    def skipped(self, layout: Layout) -> DataFrame:
        """Return the visible files that can't be loaded with ``layout``."""
        return self.manifest(layout).where(~F.col("status").isin(LOADED, IGNORED))

    def columns_delivered(self, layout: Layout) -> list[str]:
        """Return the required columns present in at least one file matching ``layout``; empty if no file matches."""
        positions = (
            self.files()
            .select(layout.positions(F.col("header")).alias("at"))
            .where("at[0] IS NOT NULL")
        )
        file_counts = positions.agg(
            *(F.count(F.col("at")[index]) for index in range(len(layout.columns)))
        ).first()
        return [
            name
            for name, count in zip(layout.columns, file_counts)
            if count and name in self._needed(layout)
        ]

    def rows(self, layout: Layout, *file_columns: str) -> DataFrame:
        """Return the data rows of all files matching ``layout`` as string columns.

        Also includes ``file_path``, ``row_no`` and any ``file_columns``.
        """
        matched_df = self._chunks.withColumn(
            "at", layout.positions(F.col("header"))
        ).where("at[0] IS NOT NULL")
        if self._needs is not None:
            pruned_positions = F.transform(
                "at",
                lambda pos: F.nullifzero(F.array_position("columns", pos)).cast("int"),
            )
            matched_df = matched_df.withColumn("at", pruned_positions)
        positions = {
            name: F.col("at")[layout.columns.index(name)]
            for name in self._needed(layout)
        }
        cells = (
            F.try_element_at("cells", pos).alias(name)
            for name, pos in positions.items()
        )
        return _explode_chunks(matched_df).select(
            "file_path", "row_no", *file_columns, *cells
        )

    def cells(self) -> DataFrame:
        """Return one row per non-null cell in the readable files, with its row number, column number and header."""
        return (
            _explode_chunks(self._chunks)
            .select(
                "file_path",
                "row_no",
                "header",
                F.posexplode("cells").alias("index", "cell_text"),
            )
            .where(F.col("cell_text").isNotNull())
            .select(
                "file_path",
                "row_no",
                (F.col("index") + 1).alias("column_no"),
                F.get("header", "index").alias("header"),
                "cell_text",
            )
        )

    def column_fill(self) -> DataFrame:
        """Return the row count (``size``) and non-null count (``filled``) per file chunk and distinct header."""
        header = F.col("header")

        def build_column_stats(position: Column) -> Column:
            return F.struct(
                *(
                    F.element_at(name, position).alias(name)
                    for name in ("header", "filled")
                )
            )

        positions = F.transform(
            distinct_headers(header), lambda name: first_position(header, name)
        )
        return self._chunks.select(
            "file_path",
            "modified_at",
            (F.col("first_row_no") == 1).alias("opens_file"),
            F.size("rows").alias("size"),
            F.transform(positions, build_column_stats).alias("columns"),
        ).select("file_path", "modified_at", "opens_file", "size", F.inline("columns"))

    def _needed(self, layout: Layout) -> Sequence[str]:
        return layout.columns if self._needs is None else self._needs[layout]


def load_status(layout: Layout) -> Column:
    """Return the status of a :meth:`DecodedFolder.files` row: ``loaded`` if it matches ``layout``, else why not."""
    status = F.col("status")
    return (
        F.when(status != READABLE, status)
        .when(layout.has_key(F.col("header")), LOADED)
        .otherwise(NO_KEY)
    )


def _decode_archived(files: DataFrame, wanted: CellSelection) -> DataFrame:
    """Decode archived files.

    Decoding costs far more than scanning, so if the archive has few partitions, each is read by several tasks.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_readers = min(
        parallelism // max(files.rdd.getNumPartitions(), 1), _MAX_READERS_PER_PART
    )
    if num_readers < 2:
        return _decode_whole_files(files, wanted)
    shards = (
        files.where(F.pmod(F.hash("file_path"), F.lit(num_readers)) == shard)
        for shard in range(num_readers)
    )
    return _decode_whole_files(union_by_name(shards), wanted).repartition(
        parallelism, "file_path", "first_row_no"
    )


def _decode_listed(
    files: DataFrame, wanted: CellSelection, piece_bytes: int
) -> DataFrame:
    """Decode listed files by distributing paths and offsets, so each task reads directly from storage."""
    size = F.when(F.col("format").isNotNull(), F.col("size"))
    is_large = F.coalesce(
        (F.col("format") == "csv") & (size > 2 * piece_bytes), F.lit(False)
    )
    small_bytes, large_bytes = files.agg(
        F.sum(F.when(~is_large, size)), F.sum(F.when(is_large, size))
    ).first()

    def get_num_partitions(total_bytes: int | None) -> int:
        return max(
            files.sparkSession.sparkContext.defaultParallelism,
            math.ceil((total_bytes or 0) / _TASK_BYTES),
        )

    small_files = files.where(F.col("store").isNotNull() & ~is_large)
    chunks = _decode_whole_files(
        small_files.repartition(get_num_partitions(small_bytes)), wanted
    )
    if "content" in files.columns:
        chunks = chunks.union(
            _decode_archived(files.where(F.col("store").isNull()), wanted)
        )
    if large_bytes:
        num_partitions = get_num_partitions(large_bytes)
        splits = _split_and_validate_csv(
            files.where(is_large), piece_bytes, num_partitions
        ).repartition(num_partitions)
        chunks = chunks.union(
            splits.mapInArrow(
                partial(decoding.decode_pieces, wanted=wanted),
                _to_spark_schema(CHUNK_SCHEMA),
            )
        )
    return chunks


def _decode_whole_files(files: DataFrame, wanted: CellSelection) -> DataFrame:
    return files.mapInArrow(
        partial(decoding.decode_files, wanted=wanted), _to_spark_schema(CHUNK_SCHEMA)
    )


def _split_and_validate_csv(
    files: DataFrame, piece_bytes: int, num_partitions: int
) -> DataFrame:
    """Split large CSV files, adding each split's first row number and its file's status, header and row count."""
    starts = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(piece_bytes))
    ).alias("start")
    byte_ranges = files.select(*csv_pieces.FILE_FIELDS, "size", starts)
    validated_df = (
        byte_ranges.withColumn("end", F.least(F.col("start") + piece_bytes, "size"))
        .repartition(num_partitions)
        .mapInArrow(csv_pieces.scan_blocks, _to_spark_schema(csv_pieces.BLOCK_SCHEMA))
        .groupBy("file_path")
        .applyInArrow(
            csv_pieces.chain_blocks, _to_spark_schema(csv_pieces.PIECE_SCHEMA)
        )
        .repartition(num_partitions)
        .mapInArrow(
            csv_pieces.check_pieces, _to_spark_schema(csv_pieces.VALIDATED_PIECE_SCHEMA)
        )
    )
    window = Window.partitionBy("file_path")
    header = F.max("header").over(window)
    reason = F.coalesce(
        F.min("fault").over(window),
        F.when(F.max("widest").over(window) > F.size(header), TOO_WIDE_REASON),
    )
    metadata_cols = {
        "status": F.when(reason.isNull(), READABLE).otherwise(UNREADABLE),
        "reason": reason,
        "header": F.when(reason.isNull(), header),
        "data_rows": F.when(reason.isNull(), F.sum("rows").over(window)),
        "first_row_no": F.sum("rows").over(window.orderBy("start")) - F.col("rows") + 1,
    }
    return stage(validated_df.withColumns(metadata_cols))


def _to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)


def _prefilter_by_name(files: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Classify files by path and null out rejected files' content, so their bytes aren't sent to the decoder."""
    path = F.col("file_path")
    file_format = F.coalesce(
        *(F.when(extension(path) == ext, name) for ext, name in formats.items())
    )

    def build_status(status: str, reason: str) -> Column:
        return F.struct(F.lit(status).alias("status"), F.lit(reason).alias("reason"))

    rejection = F.when(
        ~is_visible(path), build_status(IGNORED, "hidden or in a subfolder")
    ).when(
        file_format.isNull(),
        build_status(UNSUPPORTED, f"the extension is not one of {', '.join(formats)}"),
    )
    updates = {
        "status": rejection["status"],
        "reason": rejection["reason"],
        "format": F.when(rejection.isNull(), file_format),
    }
    if "content" in files.columns:
        updates["content"] = F.when(rejection.isNull(), F.col("content"))
    return files.withColumns(updates)


def _explode_chunks(chunks: DataFrame) -> DataFrame:
    exploded_df = chunks.select("*", F.posexplode("rows").alias("offset", "cells"))
    return exploded_df.withColumn("row_no", F.col("first_row_no") + F.col("offset"))
