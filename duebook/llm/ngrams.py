"""Hashed word and character n-gram features for a batch of texts, stored as sparse rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.batches import to_struct_array

# Longer texts are processed in chunks of this size so memory usage doesn't grow with text length.
STRETCH_CHARS = 2**18

_SPACE = ord(" ")
# 2^32 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_GOLDEN = np.uint32(0x9E3779B1)
# Latin-1 covers nearly all digits, punctuation and symbols in typical text; higher code points are treated as letters.
_LETTERS = np.array([chr(code_point).isalpha() for code_point in range(256)] + [True])


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix of ``count`` rows and ``2**bits`` columns. Keys are ``row << bits | column``, sorted ascending."""

    keys: np.ndarray
    values: np.ndarray
    count: int
    bits: int

    @property
    def rows(self) -> np.ndarray:
        return self.keys >> self.bits

    @property
    def columns(self) -> np.ndarray:
        return self.keys & (2**self.bits - 1)

    @property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(
            self.keys, np.arange(self.count + 1, dtype=np.uint32) << self.bits
        )

    def plus(self, keys: np.ndarray, values: np.ndarray) -> SparseRows:
        """Return a copy with ``values`` added at ``keys``."""
        merged_keys, inverse_indices = np.unique(
            np.concatenate([self.keys, keys]), return_inverse=True
        )
        sums = np.bincount(
            inverse_indices, np.concatenate([self.values, values]), len(merged_keys)
        )
        return replace(self, keys=merged_keys, values=sums.astype(np.float32))

    def plus_dense(self, matrix: np.ndarray) -> SparseRows:
        """Return a copy with the dense ``matrix`` added to the leading columns."""
        rows, columns = np.indices(matrix.shape, dtype=np.uint32)
        return self.plus((rows << self.bits | columns).ravel(), matrix.ravel())

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one term per key."""
        offsets = self.offsets
        is_nonempty = np.diff(offsets) > 0
        totals = np.zeros(self.count)
        totals[is_nonempty] = np.add.reduceat(terms, offsets[:-1][is_nonempty])
        return totals

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each row of ``weights``."""
        columns = self.columns.astype(np.intp)
        products = [
            self.sums(model_weights.take(columns) * self.values)
            for model_weights in weights
        ]
        return np.reshape(products, (len(weights), self.count)).T

    def vectors(self) -> pa.StructArray:
        """Convert the rows to structs in Spark ML's sparse vector layout."""
        offsets = self.offsets.astype(np.int32)
        return to_struct_array(
            type=np.zeros(self.count, np.int8),
            size=np.full(self.count, 2**self.bits, np.int32),
            indices=pa.ListArray.from_arrays(offsets, self.columns.astype(np.int32)),
            values=pa.ListArray.from_arrays(offsets, self.values.astype(np.float64)),
        )


@dataclass(frozen=True)
class Ngrams:
    """Hashing vectorizer for word and character n-grams.

    ``words`` and ``chars`` are the n-gram lengths, and ``2**bits`` is the number of columns they are hashed to.
    ``letters_only`` ignores case, digits and punctuation. With ``presence``, features are binary; otherwise each is
    the square root of the n-gram's relative frequency in the text, which gives every vector unit L2 norm.
    """

    words: tuple[int, ...] = ()
    chars: tuple[int, ...] = ()
    bits: int = 16
    letters_only: bool = False
    presence: bool = False

    def __post_init__(self) -> None:
        if not 4 <= self.bits <= 21 or not self.words + self.chars:
            raise ValueError("n-grams need at least one length, and 4 to 21 bits")

    @property
    def width(self) -> int:
        return 2**self.bits

    def of(self, texts: pa.Array) -> SparseRows:
        """Vectorize a batch into one sparse row per text. An empty text produces an empty row."""
        strings = (pc.utf8_lower(texts) if self.letters_only else texts).to_pylist()
        counts = SparseRows(*self._count(strings, 0), len(strings), self.bits)
        for start in range(
            STRETCH_CHARS, max(map(len, strings), default=0), STRETCH_CHARS
        ):
            counts = counts.plus(*self._count(strings, start))
        if self.presence:
            return replace(counts, values=np.ones_like(counts.values))
        totals = np.repeat(
            counts.sums(counts.values).astype(np.float32), np.diff(counts.offsets)
        )
        return replace(counts, values=np.sqrt(counts.values / totals))

    def _count(self, strings: list[str], start: int) -> tuple[np.ndarray, np.ndarray]:
        padded = [
            f" {text[start : start + STRETCH_CHARS]} " if len(text) > start else ""
            for text in strings
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        is_word_char = (
            _LETTERS.take(code_points, mode="clip")
            if self.letters_only
            else code_points > _SPACE
        )
        code_points = np.where(is_word_char, code_points, np.uint32(_SPACE))
        rows = np.repeat(
            np.arange(len(padded), dtype=np.uint32) << self.bits, list(map(len, padded))
        )

        keys = list(self._keys(code_points, rows, self.chars))
        if self.words:
            starts, hashes = _hash_words(code_points, is_word_char)
            keys += self._keys(hashes, rows[starts], self.words)
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return keys, counts.astype(np.float32)

    def _keys(
        self, symbols: np.ndarray, rows: np.ndarray, lengths: tuple[int, ...]
    ) -> Iterator[np.ndarray]:
        """Yield the n-gram keys for each length, skipping n-grams that cross a row boundary."""
        hashes = np.ones(len(symbols) + 1, np.uint32)
        for length in range(1, max(lengths, default=0) + 1):
            hashes = _mix_hashes(hashes[:-1] + symbols[length - 1 :])
            if length in lengths:
                start_rows = rows[: len(hashes)]
                yield (start_rows | hashes >> (32 - self.bits))[
                    start_rows == rows[length - 1 :]
                ]


@dataclass(frozen=True)
class SelectedNgrams:
    """A subset of the n-gram features, reindexed from 0. ``columns`` must be sorted ascending."""

    ngrams: Ngrams
    columns: np.ndarray

    @property
    def bits(self) -> int:
        return max(len(self.columns) - 1, 1).bit_length()

    @property
    def width(self) -> int:
        return 2**self.bits

    def of(self, texts: pa.Array) -> SparseRows:
        features = self.ngrams.of(texts)
        mask = np.isin(features.columns, self.columns, kind="table")
        columns = np.searchsorted(self.columns, features.columns[mask]).astype(
            np.uint32
        )
        return SparseRows(
            features.rows[mask] << self.bits | columns,
            features.values[mask],
            features.count,
            self.bits,
        )


def _hash_words(
    code_points: np.ndarray, is_word_char: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each word. The input must begin and end with a space."""
    boundaries = np.flatnonzero(np.diff(is_word_char)) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.cumsum(lengths) - lengths
    word_chars = code_points[is_word_char]
    positions = np.arange(len(word_chars), dtype=np.uint32) - np.repeat(
        offsets.astype(np.uint32), lengths
    )
    return starts, np.add.reduceat(
        _mix_hashes(_mix_hashes(word_chars) + positions), offsets, dtype=np.uint32
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN
    return (values ^ values >> 15) * _GOLDEN
