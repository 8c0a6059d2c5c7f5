"""Exact word, symbol and repetition counts for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute five counts for each text. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: words and their total length in code points
    - ``n_symbols``: characters matching ``SYMBOLS``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line in the text
    - ``n_repeat_words``: words covered by any word trigram that occurs more than once in the text
    """

    def count_per_text(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)).astype(np.int64)

    segments = pc.ascii_split_whitespace(texts)
    word_rows, words = _filter_pieces(segments, pc.not_equal(segments.flatten(), ""))
    segments = pc.split_pattern(texts, "\n")
    line_rows, lines = _filter_pieces(
        segments, pc.match_substring_regex(segments.flatten(), _WORD_CHARACTER)
    )
    _, unique_line_indices = np.unique(
        _encode_pairs(line_rows, _dictionary_encode(lines)), return_index=True
    )
    return {
        "n_words": count_per_text(word_rows),
        "word_chars": count_per_text(word_rows, pc.utf8_length(words).to_numpy()),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS)
        .to_numpy()
        .astype(np.int64),
        "n_dup_lines": count_per_text(line_rows)
        - count_per_text(line_rows[unique_line_indices]),
        "n_repeat_words": count_per_text(
            word_rows[_in_repeated_window(word_rows, _dictionary_encode(words))]
        ),
    }


def _filter_pieces(
    segments: pa.ListArray, mask: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the parent row index and text of each segment selected by ``mask``."""
    return pc.list_parent_indices(segments).filter(
        mask
    ).to_numpy(), segments.flatten().filter(mask)


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy()


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _dictionary_encode(left.astype(np.int64) << 32 | right)


def _in_repeated_window(rows: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(rows[: 1 - REPEAT_WINDOW] == rows[REPEAT_WINDOW - 1 :])
    window_ids = rows[starts]
    for offset in range(REPEAT_WINDOW):
        window_ids = _encode_pairs(window_ids, word_ids[starts + offset])
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated
