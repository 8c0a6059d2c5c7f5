"""Vectorised CSV parsing that locates records and cells without running Python code per record."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Strings treated as null in exports; these match the defaults of pandas' readers.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

STRETCH_BYTES = 4 * 2**20

_QUOTE, _COMMA, _LINE_FEED, _RETURN = b'",\n\r'


@dataclass(frozen=True)
class Records:
    """A batch of records, each stored as its first cell index (``firsts``) and cell count (``widths``).

    Cells are decoded lazily, when their indices are passed to ``texts``.
    """

    texts: Callable[[np.ndarray], pa.Array]
    firsts: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, records: Sequence[Sequence[str | None]]) -> Records:
        rows = pa.array(records, pa.list_(pa.string()))
        return cls(
            rows.values.take, rows.offsets.to_numpy()[:-1], np.diff(rows.offsets)
        )

    def __len__(self) -> int:
        return len(self.firsts)

    def __getitem__(self, indexer: slice | np.ndarray) -> Records:
        return replace(self, firsts=self.firsts[indexer], widths=self.widths[indexer])

    def header(self) -> list[str | None]:
        """Return the first record's values, converting only empty strings to null."""
        return [
            text or None
            for text in self.texts(
                self.firsts[0] + np.arange(self.widths[0])
            ).to_pylist()
        ]

    def rows(self, columns: np.ndarray | None = None) -> pa.ListArray:
        """Return each record's cells at the ascending indices in ``columns``, or all cells by default.

        Short records are not padded. Null markers are converted to null.
        """
        columns = np.arange(self.widths.max(initial=0)) if columns is None else columns
        counts = np.searchsorted(columns, self.widths)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        column_indices = columns[
            np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
        ]
        cells = self.texts(np.repeat(self.firsts, counts) + column_indices)
        return pa.ListArray.from_arrays(
            offsets, pc.if_else(pc.is_in(cells, pa.array(NULL_MARKERS)), None, cells)
        )

    def with_data(self) -> Records:
        """Drop all-null records. The first cell is checked as a fast path, which covers nearly all records."""
        has_data = _has_values(self.rows(np.arange(1)))
        has_data[~has_data] = _has_values(self[~has_data].rows())
        return self[has_data]


def parse_csv_records(content: bytes, is_file_start: bool = True) -> Iterator[Records]:
    """Yield batches of records from a UTF-8 file, or from a split that starts on a record boundary.

    Raises ``ValueError`` on reaching invalid UTF-8 or if the input ends inside a quoted field.
    """
    data = np.frombuffer(content, np.uint8)[
        len(BOM_UTF8) * (is_file_start and content.startswith(BOM_UTF8)) :
    ]
    buffer_size = STRETCH_BYTES
    while len(data):
        is_last = buffer_size >= len(data)
        buffer = (
            np.append(data, np.uint8(_LINE_FEED)) if is_last else data[:buffer_size]
        )
        cell_ends = filter_unquoted_positions(
            buffer, np.flatnonzero(_is_separator(buffer))
        )
        last_cell_indices = np.flatnonzero(buffer[cell_ends] != _COMMA)
        consumed = cell_ends[last_cell_indices[-1]] + 1 if len(last_cell_indices) else 0
        if is_last and consumed < len(buffer):
            raise ValueError("a quote is never closed")
        if consumed:
            yield _split_records(
                buffer, cell_ends[: last_cell_indices[-1] + 1], last_cell_indices
            )
        data = data[consumed:]
        buffer_size = STRETCH_BYTES if consumed else 2 * buffer_size


def filter_unquoted_positions(
    data: np.ndarray, positions: np.ndarray, starts_quoted: bool = False
) -> np.ndarray:
    """Filter ascending ``positions`` to those outside quoted fields. ``data`` must start on a line boundary.

    An even-length run of quotes leaves the quote state unchanged. An odd-length run closes a quoted field, or opens
    one at the start of a field. So an odd run after a separator toggles the state, and any other resets it to unquoted.
    """
    quotes = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
    is_toggle = (odd_runs == 0) | _is_separator(data[odd_runs - 1])
    toggles = np.cumsum(is_toggle) + starts_quoted
    is_quoted = np.concatenate(
        [
            [starts_quoted],
            (toggles - np.maximum.accumulate(toggles * ~is_toggle)) % 2 == 1,
        ]
    )
    positions_per_state = np.diff(
        np.searchsorted(positions, odd_runs), prepend=0, append=len(positions)
    )
    return positions[~np.repeat(is_quoted, positions_per_state)]


def is_line_end(data: np.ndarray) -> np.ndarray:
    """Return a mask of CR and LF bytes. CRLF counts as two line endings, producing an extra empty record."""
    return (data == _LINE_FEED) | (data == _RETURN)


def _is_separator(data: np.ndarray) -> np.ndarray:
    return (data == _COMMA) | is_line_end(data)


def _split_records(
    data: np.ndarray, cell_ends: np.ndarray, last_cell_indices: np.ndarray
) -> Records:
    """Build records from cell end offsets without copying ``data``. Each raw cell includes its trailing separator."""
    try:
        str(data[: cell_ends[-1]].data, "utf-8")
    except UnicodeDecodeError:
        raise ValueError("the text is not UTF-8") from None
    offsets = np.concatenate([[0], cell_ends + 1]).astype(np.int32)
    cells = pa.BinaryArray.from_buffers(
        pa.binary(), len(cell_ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )

    def decode_cells(indices: np.ndarray) -> pa.Array:
        raw = pc.binary_replace_slice(cells.take(indices), -1, len(data), b"").view(
            pa.string()
        )
        is_quoted = pc.starts_with(raw, '"')
        if not is_quoted.true_count:
            return raw
        quoted, suffix = pc.extract_regex(
            raw.filter(is_quoted), r'(?s)^"(?P<a>(?:[^"]|"")*)"(?P<b>.*)$'
        ).flatten()
        unescaped = pc.binary_join_element_wise(
            pc.replace_substring(quoted, '""', '"'), suffix, ""
        )
        return pc.replace_with_mask(raw, is_quoted, unescaped)

    widths = np.diff(last_cell_indices, prepend=-1)
    return Records(decode_cells, last_cell_indices + 1 - widths, widths)


def _has_values(rows: pa.ListArray) -> np.ndarray:
    non_null_row_indices = (
        pc.list_parent_indices(rows).filter(rows.values.is_valid()).to_numpy()
    )
    return np.bincount(non_null_row_indices, minlength=len(rows)) > 0
