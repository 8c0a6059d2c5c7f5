"""Tests for tokenization and sequence packing against the underlying tokenizer and a list-based bin packer."""

import json
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duebook.llm.packing import pack_best_fit, pack_documents, explode_pieces
from duebook.llm.queries import resolve_tokenizer_path
from duebook.llm.tokenizing import ID_TYPE, TextEncoder
from tests.llm.corpus import prose, table, with_clashing_columns

FRAGMENTS = [
    *" \n\t\r.,'!<1é\xa0 　\x85\x00日😀",
    "  ",
    "\n\n",
    "the",
    "It",
    "'s",
    "ll",
    "<|endoftext|>",
]


def ids_of(packed):
    return np.frombuffer(packed, ID_TYPE).tolist()


def reference_packing(sizes, capacity, most_open):
    open_loads, closed_loads = [], []
    for size in sizes:
        best_load = max(
            (load for load in open_loads if load + size <= capacity), default=0
        )
        if best_load:
            open_loads.remove(best_load)
        open_loads = sorted([*open_loads, best_load + size])
        if open_loads[-1] == capacity or len(open_loads) > most_open:
            closed_loads.append(open_loads.pop())
    return closed_loads + open_loads[::-1]


@pytest.fixture(scope="module", params=["as given", "with a prefix space"])
def encoders(request):
    config = json.loads(resolve_tokenizer_path().read_text())
    config["pre_tokenizer"]["add_prefix_space"] = request.param != "as given"
    return TextEncoder(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    actual = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert list(map(ids_of, actual)) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 6))
def test_bitset_packing_matches_reference(sizes, most_open):
    bins = list(
        pack_best_fit(((size, i) for i, size in enumerate(sizes)), 20, most_open)
    )
    assert sorted(sum(bins, [])) == list(range(len(sizes)))
    assert [sum(sizes[i] for i in indices) for indices in bins] == reference_packing(
        sizes, 20, most_open
    )


def test_documents_can_be_reconstructed_from_packed_sequences(spark):
    texts = [prose(doc_id % 30, doc_id) for doc_id in range(300)]
    texts += [None, prose(60_000, "long", "cc"), " the" * 63, " the" * 64, " the" * 127]
    documents_df = with_clashing_columns(table(spark, enumerate(texts))).repartition(
        2, "doc_id"
    )
    pieces = (
        explode_pieces(
            pack_documents(documents_df, resolve_tokenizer_path(), capacity=64)
        )
        .coalesce(1)
        .collect()
    )

    ids_by_document = defaultdict(list)
    ids_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.start == len(
            ids_by_document[piece.doc_id]
        ) and piece.length == len(ids_of(piece.ids))
        assert piece.length == 64 or (piece.piece == 0 and piece.length > 0)
        ids_by_document[piece.doc_id] += ids_of(piece.ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(ids_by_sequence[piece.sequence_id])
        ids_by_sequence[piece.sequence_id] += ids_of(piece.ids)

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    assert ids_by_document == {
        doc_id: tokenizer.encode(text or "").ids + [0]
        for doc_id, text in enumerate(texts)
    }
    lengths = list(map(len, ids_by_sequence.values()))
    assert max(lengths) == 64 and sum(lengths) > 0.99 * 64 * len(lengths)


def test_packs_duplicate_and_null_id_rows_regardless_of_order(spark):
    rows = [(2, "b"), (None, "c"), (1, "a"), (1, "a"), (None, None)]
    forward_df, reversed_df = (
        pack_documents(table(spark, rows[::step]).coalesce(1), resolve_tokenizer_path())
        for step in (1, -1)
    )
    (sequence,) = forward_df.collect()
    assert ids_of(sequence.ids) == [
        0,
        66,
        0,
        64,
        0,
        64,
        0,
        65,
        0,
    ] and reversed_df.collect() == [sequence]
    assert "Exchange" not in forward_df._jdf.queryExecution().executedPlan().toString()
    assert pack_documents(table(spark, []), resolve_tokenizer_path()).count() == 0
