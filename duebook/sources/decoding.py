"""Executor-side decoding of file contents into batches of string cells, pruned to the columns a job needs.

All downstream steps (header matching, ID normalisation and type casting) use Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa

from duebook.sources.csv_text import Records, parse_csv_records
from duebook.sources.file_access import read_content, iter_rows
from duebook.sources.workbook import iter_sheet_records

READABLE = "readable"
UNREADABLE = "unreadable"
TOO_WIDE_REASON = "a record is longer than the header"

CHUNK_ROWS = 2_000

_FILE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "status": pa.string(),
        "reason": pa.string(),
        "header": pa.list_(pa.string()),
        "data_rows": pa.int64(),
        "first_row_no": pa.int64(),
        "columns": pa.list_(pa.int32()),
        "filled": pa.list_(pa.int64()),
    }
)
# Each file produces one row per chunk of data rows, and always at least one. The first chunk has first_row_no 1.
# ``rows`` holds the cells at the 1-based positions in ``columns``, or all cells if ``columns`` is null.
CHUNK_SCHEMA = _FILE_SCHEMA.append(pa.field("rows", pa.list_(pa.list_(pa.string()))))


@dataclass(frozen=True)
class CellSelection:
    """Column pruning options for the decoder. All columns are selected by default.

    Each entry in ``hints`` is a pair of substring lists, matched against headers ignoring case and spaces. If any of a
    file's headers matches the first list, the columns matching the second are selected. With ``count_filled``, each
    chunk also reports the non-null count of every column in the header.
    """

    hints: Sequence[tuple[Sequence[str], Sequence[str]]] | None = None
    count_filled: bool = False

    def columns(self, header: Sequence[str | None]) -> np.ndarray | None:
        def match_columns(substrings: Sequence[str]) -> set[int]:
            return {
                i
                for i, name in enumerate(header)
                for text in substrings
                if _normalise_header(text) in _normalise_header(name)
            }

        if self.hints is None:
            return None
        return np.array(
            sorted(
                {
                    i
                    for keys, names in self.hints
                    if match_columns(keys)
                    for i in match_columns(names)
                }
            ),
            np.int32,
        )


def decode_files(
    batches: Iterator[pa.RecordBatch], wanted: CellSelection
) -> Iterator[pa.RecordBatch]:
    """Decode files that have a ``format``; pass the others through with their existing status.

    Decoding is all-or-nothing per file, so each file is fully validated even if none of its columns are selected.
    """
    for file in iter_rows(batches):
        yield from (_read(file, wanted) if file["format"] else []) or [
            _build_chunk(file, Records.of([]), 1, wanted)
        ]


def decode_pieces(
    batches: Iterator[pa.RecordBatch], wanted: CellSelection
) -> Iterator[pa.RecordBatch]:
    """Decode validated CSV splits, each annotated with its header and first row number."""
    for split in iter_rows(batches):
        row_no = split["first_row_no"]
        is_file_start = split["start"] == 0
        columns = wanted.columns(split["header"] or [])
        if split["data_rows"] and (
            columns is None or len(columns) or wanted.count_filled
        ):
            for records in _iter_data_chunks(
                parse_csv_records(read_content(split), is_file_start),
                skip=int(is_file_start),
            ):
                yield _build_chunk(split, records, row_no, wanted)
                row_no += len(records)
        elif is_file_start:
            yield _build_chunk(split, Records.of([]), 1, wanted)


def read_table(
    file_format: str, content: bytes
) -> tuple[list[str | None], Iterator[Records]]:
    """Return a file's header and an iterator of data chunks. Malformed input raises here or during iteration."""
    if file_format == "csv":
        batches = parse_csv_records(content)
    else:
        records = iter_sheet_records(content)
        batches = map(Records.of, iter(lambda: list(islice(records, CHUNK_ROWS)), []))
    first_batch = next(batches, None if file_format == "csv" else Records.of([[]]))
    if first_batch is None:
        raise ValueError("the file is empty")
    header = first_batch.header()

    def validate_width(batch: Records) -> Records:
        if file_format == "csv" and batch.widths.max() > len(header):
            raise ValueError(TOO_WIDE_REASON)
        return batch

    return header, _iter_data_chunks(
        map(validate_width, chain([first_batch], batches)), skip=1
    )


def _read(file: dict, wanted: CellSelection) -> list[pa.RecordBatch]:
    """Decode a file into chunks and update its status in place.

    Missing, inaccessible or malformed files are marked unreadable. Other storage errors propagate so that Spark
    retries the task.
    """
    try:
        content = read_content(file)
    except (FileNotFoundError, PermissionError) as error:
        file.update(status=UNREADABLE, reason=str(error))
        return []
    chunks, row_count = [], 0
    try:
        header, data_chunks = read_table(file["format"], content)
        metadata = {**file, "status": READABLE, "header": header}
        for records in data_chunks:
            chunks.append(_build_chunk(metadata, records, row_count + 1, wanted))
            row_count += len(records)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt input can raise almost any exception type from the zip and XML readers.
        file.update(status=UNREADABLE, reason=str(error) or type(error).__name__)
        return []
    file.update(metadata, data_rows=row_count)
    return [
        chunk.set_column(
            CHUNK_SCHEMA.get_field_index("data_rows"), "data_rows", [row_count]
        )
        for chunk in chunks
    ]


def _iter_data_chunks(batches: Iterator[Records], skip: int) -> Iterator[Records]:
    for batch in batches:
        records, skip = batch[skip:].with_data(), 0
        yield from (
            records[start : start + CHUNK_ROWS]
            for start in range(0, len(records), CHUNK_ROWS)
        )


def _build_chunk(
    file: dict, records: Records, first_row_no: int, wanted: CellSelection
) -> pa.RecordBatch:
    header = file.get("header") or []
    columns = wanted.columns(header)
    metadata = {
        **file,
        "first_row_no": first_row_no,
        "columns": None if columns is None else columns + 1,
    }
    if wanted.count_filled:
        metadata["filled"] = [
            records.rows(np.array([i])).values.is_valid().true_count
            for i in range(len(header))
        ]
    rows = pa.ListArray.from_arrays([0, len(records)], records.rows(columns))
    return pa.RecordBatch.from_struct_array(
        pa.array([metadata], pa.struct(_FILE_SCHEMA))
    ).append_column("rows", rows)


def _normalise_header(text: str | None) -> str:
    return (text or "").lower().replace(" ", "")
