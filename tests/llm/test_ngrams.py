"""Tests for hashed n-gram features, batch slicing and bounded sampling."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import ngrams
from duebook.llm.batches import ROW_BYTES, slices
from duebook.llm.ngrams import Ngrams, SelectedNgrams
from duebook.llm.training_sets import sample_labels
from tests.llm.corpus import prose, table

TEXTS = ["", "a", "ab ab ab", " ", prose(40, 1), "😀 é\n\tx", prose(30, 2, "dd"), ""]
MIXED_NGRAMS = Ngrams(words=(1, 2), chars=(2, 3), bits=21)


def sparse_rows_to_dicts(matrix):
    return [
        dict(
            zip(matrix.columns[start:stop].tolist(), matrix.values[start:stop].tolist())
        )
        for start, stop in zip(matrix.offsets, matrix.offsets[1:])
    ]


def test_feature_values_are_square_roots_of_relative_frequencies():
    for text, row in zip(
        TEXTS, sparse_rows_to_dicts(MIXED_NGRAMS.of(pa.array(TEXTS))), strict=True
    ):
        padded, tokens = (
            f" {text} ".replace("\n", " ").replace("\t", " ") if text else ""
        ), text.split()
        counts = Counter(
            padded[i : i + size]
            for size in (2, 3)
            for i in range(len(padded) - size + 1)
        )
        counts.update(
            tuple(tokens[i : i + size])
            for size in (1, 2)
            for i in range(len(tokens) - size + 1)
        )
        assert sorted(row.values()) == pytest.approx(
            sorted((n / counts.total()) ** 0.5 for n in counts.values())
        )


def test_features_are_independent_of_batching(monkeypatch):
    monkeypatch.setattr(ngrams, "STRETCH_CHARS", 50)
    unbatched = [
        sparse_rows_to_dicts(MIXED_NGRAMS.of(pa.array([text])))[0] for text in TEXTS
    ]
    assert sparse_rows_to_dicts(MIXED_NGRAMS.of(pa.array(TEXTS))) == unbatched


def test_long_text_is_not_truncated():
    unigrams = Ngrams(words=(1,), bits=21, letters_only=True, presence=True)
    long_features, short_features = sparse_rows_to_dicts(
        unigrams.of(pa.array(["abc " * 200_000 + "End!", "abc, end"]))
    )
    assert long_features == short_features


def test_selected_columns_are_reindexed():
    all_features = sparse_rows_to_dicts(MIXED_NGRAMS.of(pa.array(TEXTS)))
    selected = sorted(all_features[2])[1:4]
    actual = sparse_rows_to_dicts(
        SelectedNgrams(MIXED_NGRAMS, np.array(selected, np.uint32)).of(pa.array(TEXTS))
    )
    assert actual == [
        {selected.index(key): value for key, value in row.items() if key in selected}
        for row in all_features
    ]


def test_slices_cover_all_rows_within_size_limit():
    texts = ["x" * size for size in (0, 5_000, 10, 10, 900, 900, 900, 0)]
    batches = [texts[row_slice] for row_slice in slices(pa.array(texts), size=2_000)]
    assert sum(batches, []) == texts
    assert all(
        sum(len(text) + ROW_BYTES for text in batch[1:]) <= 2_000 for batch in batches
    )


def test_balanced_sample_respects_limit_and_keeps_entire_minority_class(spark):
    rows = [
        (doc_id, "rare" if doc_id < 10 else "common") for doc_id in range(3_000)
    ] + [(None, "rare"), (5_000, None)]
    sample_df = sample_labels(
        table(spark, rows, "doc_id long, lang string"), ["lang"], 100, balance="lang"
    )
    assert Counter(row.lang for row in sample_df.collect()) == {
        "rare": 10,
        "common": 90,
    }
