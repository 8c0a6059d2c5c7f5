"""Tests for quality rules and pairwise ranking. Low-quality examples are generated by corrupting synthetic text."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duebook.llm.quality_ranking import fit_ranker, pairs_from_labels, rank_documents
from duebook.llm.quality_rules import Thresholds, apply_quality_rules, fit_quality_model
from duebook.llm.text_counts import compute_text_counts
from tests.llm.corpus import by_id, prose, table, with_clashing_columns, words

LABELS_SCHEMA = "doc_id long, quality int"
PAIRS_SCHEMA = "winner long, loser long"
FRAGMENTS = ["a ", "b ", "a a b ", "a\n", *"a#<😀\n\r\t\v\f\x1c\x85\xa0"]


def example(number):
    text = prose(50 + number % 50, number)
    corrupted = {0: text.upper().replace(" ", "!! "), 5: text.replace(" ", " | ")}.get(
        number % 10
    )
    return (number, corrupted or text), (number, int(not corrupted))


def counted_by_hand(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return [
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@pytest.fixture(scope="module")
def training(spark):
    documents, labels = map(list, zip(*map(example, range(150))))
    documents += [documents[0], (900, None), (901, ""), (None, "x")]
    labels += [labels[0], (900, 1), (901, 0), (None, 0), (902, None)]
    return with_clashing_columns(table(spark, documents)), table(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


@pytest.fixture(scope="module")
def ranker(training):
    documents_df, labels_df = training
    return fit_ranker(documents_df, pairs_from_labels(labels_df, F.col("quality") == 1))


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_text_counts_match_reference(texts):
    assert [
        list(row) for row in zip(*compute_text_counts(pa.array(texts)).values())
    ] == list(map(counted_by_hand, texts))


def test_classifier_keeps_exactly_the_high_quality_held_out_texts(spark, model):
    documents, labels = zip(*map(example, range(1_000, 1_100)))
    scored = by_id(apply_quality_rules(table(spark, documents), model))
    assert all(
        scored[doc_id].kept == quality and not scored[doc_id].base_failed
        for doc_id, quality in labels
    )


def test_probabilities_are_calibrated_for_uninformative_labels(spark):
    documents_df = table(spark, [(doc_id, prose(60, doc_id)) for doc_id in range(400)])
    labels_df = table(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    held_out = apply_quality_rules(
        documents_df.filter("doc_id >= 300"), fit_quality_model(documents_df, labels_df)
    ).collect()
    assert all(0.6 < row.probability < 0.9 for row in held_out)


def test_thresholds_are_inclusive(spark, model):
    def make_repetitive_text(count):
        return " ".join(words(count, 1) * 2 + words(100 - 2 * count, 2))

    documents_df = table(
        spark,
        enumerate(
            [
                prose(49, 1),
                prose(50, 1),
                make_repetitive_text(25),
                make_repetitive_text(26),
            ]
        ),
    )
    scored = apply_quality_rules(
        documents_df, model, Thresholds(min_probability=0)
    ).collect()
    assert (
        [row.base_failed for row in scored]
        == [not row.kept for row in scored]
        == [True, False, False, True]
    )


def test_rules_handle_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (None, prose(100_000, 1)), *[example(3)[0]] * 2]
    scored = (
        apply_quality_rules(with_clashing_columns(table(spark, rows)), model)
        .drop("text")
        .collect()
    )
    assert [(row.n_words, row.kept) for row in scored] == [(0, False)] * 2 + [
        (100_000, True)
    ] + [(53, True)] * 2
    assert apply_quality_rules(table(spark, []), model).count() == 0


def test_falls_back_to_rules_without_labels(spark):
    untrained_model = fit_quality_model(
        table(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    scored = apply_quality_rules(
        table(spark, [example(0)[0], (1, "short")]), untrained_model
    ).collect()
    assert [(row.probability, row.kept) for row in scored] == [
        (0.5, True),
        (0.5, False),
    ]


def test_pairs_cover_all_labeled_documents_evenly(spark):
    labels_df = table(
        spark, [(doc_id, int(doc_id >= 3)) for doc_id in range(13)], LABELS_SCHEMA
    )
    pairs = pairs_from_labels(labels_df, F.col("quality") == 1).collect()
    assert sorted(row.winner for row in pairs) == list(range(3, 13))
    assert sorted(Counter(row.loser for row in pairs).values()) == [3, 3, 4]
    assert (
        pairs_from_labels(
            labels_df.filter("quality = 1"), F.col("quality") == 1
        ).count()
        == 0
    )


def test_quantile_cutoff_drops_exactly_the_low_quality_held_out_texts(spark, ranker):
    documents, labels = zip(*map(example, range(1_000, 1_100)))
    ranked = by_id(rank_documents(table(spark, documents), ranker, drop_share=0.2))
    assert all(ranked[doc_id].kept == quality for doc_id, quality in labels)
    assert {row.cutoff for row in ranked.values()} == {
        sorted(row.strength for row in ranked.values())[20]
    }


def test_ranker_learns_total_order_from_adjacent_grade_pairs(spark):
    documents_df = table(
        spark,
        [
            (doc_id, prose(40, doc_id, ["aa", "bb", "cc"][doc_id % 3]))
            for doc_id in range(90)
        ],
    )
    pairs = [(doc_id + 1, doc_id) for doc_id in range(60) if doc_id % 3 < 2] + [
        (None, 1),
        (1, 0),
        (777, 2),
    ]
    ranked_df = rank_documents(
        documents_df.filter("doc_id >= 60"),
        fit_ranker(documents_df, table(spark, pairs, PAIRS_SCHEMA)),
        0,
    )
    assert [row.doc_id % 3 for row in ranked_df.orderBy("strength").collect()] == [
        0
    ] * 10 + [1] * 10 + [2] * 10


def test_ranking_handles_edge_case_rows(spark, ranker):
    rows = [(1, None), (2, ""), (None, prose(100_000, 1)), *[example(0)[0]] * 3]
    ranked = rank_documents(
        with_clashing_columns(table(spark, rows)), ranker, drop_share=0.3
    ).collect()
    strengths = {row.doc_id: row.strength for row in ranked}
    assert strengths[1] == strengths[2] == 0 and strengths[0] < min(0, strengths[None])
    assert [row.kept for row in ranked] == [True] * 6
    assert rank_documents(table(spark, []), ranker, 0.5).count() == 0


def test_all_documents_tie_and_are_kept_without_training_pairs(spark):
    untrained_ranker = fit_ranker(table(spark, []), table(spark, [], PAIRS_SCHEMA))
    ranked = rank_documents(
        table(spark, [example(0)[0], example(1)[0]]), untrained_ranker, 0.5
    ).collect()
    assert [(row.strength, row.kept) for row in ranked] == [(0, True)] * 2
