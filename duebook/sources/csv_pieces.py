"""Executor-side functions that split a large CSV file on record boundaries, allowing for multiline quoted fields.

Each block of complete lines is scanned independently to find its first record offset and whether it ends inside a
quoted field, for both possible initial quote states. Chaining the results in order gives the record boundaries.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from duebook.sources.csv_text import (
    parse_csv_records,
    is_line_end,
    filter_unquoted_positions,
)
from duebook.sources.file_access import read_content, iter_rows, open_file

FILE_FIELDS = {
    "file_path": pa.string(),
    "modified_at": pa.timestamp("us"),
    "store": pa.string(),
    "stored_path": pa.string(),
}
PIECE_SCHEMA = pa.schema({**FILE_FIELDS, "start": pa.int64(), "end": pa.int64()})
BLOCK_SCHEMA = pa.schema(
    [
        *PIECE_SCHEMA,
        ("first_record", pa.list_(pa.int64())),
        ("ends_quoted", pa.list_(pa.bool_())),
    ]
)
VALIDATED_PIECE_SCHEMA = pa.schema(
    [
        *PIECE_SCHEMA,
        ("fault", pa.string()),
        ("header", pa.list_(pa.string())),
        ("widest", "int64"),
        ("rows", "int64"),
    ]
)

_SEARCH_BYTES = 2**16


def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the first record offset and final quote state of the lines that start in each byte range.

    Both results are pairs: the value if the block starts outside a quoted field, then the value if it starts inside.
    """
    for block in iter_rows(batches):
        with open_file(block) as file:
            start, end = _find_line_start(file, block["start"]), _find_line_start(
                file, block["end"]
            )
            data = np.frombuffer(file.read_at(end - start, start), np.uint8)
        line_ends = np.append(np.flatnonzero(is_line_end(data)), len(data))
        ends_if_unquoted, ends_if_quoted = (
            filter_unquoted_positions(data, line_ends, starts_quoted)
            for starts_quoted in (False, True)
        )
        block["first_record"] = [
            start,
            min(start + ends_if_quoted[0] + 1, end) if len(ends_if_quoted) else None,
        ]
        block["ends_quoted"] = [
            len(data) not in ends[-1:] for ends in (ends_if_unquoted, ends_if_quoted)
        ]
        yield pa.RecordBatch.from_pylist([block], BLOCK_SCHEMA)


def chain_blocks(blocks: pa.Table) -> pa.Table:
    """Propagate the quote state through one file's blocks and return splits aligned to record boundaries."""
    ordered = blocks.sort_by("start").to_pylist()
    starts = []
    is_quoted = False
    for block in ordered:
        starts.append(block["first_record"][is_quoted])
        is_quoted = block["ends_quoted"][is_quoted]
    bounds = sorted({0, *(set(starts) - {starts[0], None}), ordered[-1]["end"]})
    return pa.Table.from_pylist(
        [{**ordered[0], "start": start, "end": end} for start, end in pairwise(bounds)],
        PIECE_SCHEMA,
    )


def check_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Validate each split and collect its statistics.

    Adds any parse error (``fault``), the maximum field count (``widest``) and the data row count (``rows``). The first
    split of a file also gets the ``header``.
    """
    for split in iter_rows(batches):
        split.update(widest=0, rows=0)
        try:
            for records in parse_csv_records(read_content(split), split["start"] == 0):
                split["widest"] = max(split["widest"], records.widths.max())
                if split["start"] == 0 and "header" not in split:
                    split["header"], records = records.header(), records[1:]
                split["rows"] += len(records.with_data())
        except ValueError as error:
            split["fault"] = str(error)
        yield pa.RecordBatch.from_pylist([split], VALIDATED_PIECE_SCHEMA)


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return len(BOM_UTF8) * (file.read_at(len(BOM_UTF8), 0) == BOM_UTF8)
    for position in range(offset - 1, file.size(), _SEARCH_BYTES):
        if match := re.search(b"[\r\n]", file.read_at(_SEARCH_BYTES, position)):
            return position + match.end()
    return file.size()
