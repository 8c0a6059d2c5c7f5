"""Tests for the toxicity classifier chain, evaluated on held-out texts. The toxic words are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from duebook.llm.linear import Learner
from duebook.llm.ngrams import Ngrams
from duebook.llm.toxicity import fit_chain, score_toxicity, split_into_categories
from duebook.llm.training_sets import build_ngram_examples
from tests.llm.corpus import by_id, prose, table, with_clashing_columns

CATEGORIES = ["rude", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, rude int, threat int, toxic int"


def example(number):
    is_rude = number % 4 == 0
    is_threat = number % 7 == 0
    text = f"{prose(20, number)} {'Grobble!' * is_rude} {prose(20, -number)} {'smiteyou' * is_threat}"
    return (number, text), (
        number,
        int(is_rude),
        int(is_threat),
        int(is_rude or is_threat),
    )


@pytest.fixture(scope="module")
def chain(spark):
    documents, labels = map(list, zip(*map(example, range(200))))
    documents += [documents[0], (900, None), (901, ""), (None, "Grobble")]
    labels += [
        labels[0],
        (900, 1, 1, 1),
        (901, 1, 1, 1),
        (None, 0, 0, 0),
        (1, None, 1, 1),
        (999, 1, 1, 1),
    ]
    return fit_chain(
        with_clashing_columns(table(spark, documents)),
        table(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
    )


def test_predicts_each_category_on_held_out_texts(spark, chain):
    documents, labels = zip(*map(example, range(1_000, 1_100)))
    scored = by_id(score_toxicity(table(spark, documents), chain))
    for doc_id, *expected in labels:
        row = scored[doc_id]
        assert [round(row.p_rude), round(row.p_threat), round(row.p_toxic)] == expected
        assert (row.toxic, row.score) == (
            bool(expected[2]),
            max(row.p_rude, row.p_threat, row.p_toxic),
        )


def test_classifiers_depend_only_on_earlier_classifiers_in_chain(chain):
    assert chain.couplings[2, 0] > 0 and chain.couplings[2, 1] > 0
    assert not any(chain.couplings[i, i:].any() for i in range(3))


def test_out_of_fold_margins_have_no_label_leakage(spark):
    rng = random.Random(1)
    rows = [(doc_id, prose(30, doc_id), rng.random() < 0.5) for doc_id in range(200)]
    ngrams = Ngrams(words=(1,), bits=14)
    examples_df = build_ngram_examples(
        table(spark, rows, "doc_id long, text string, heads boolean"), ngrams, folds=3
    )
    model, out_of_fold_df = Learner(1e-5).cross_fit(
        examples_df, F.col("heads"), ngrams.width, folds=3
    )
    assert (
        model.transform(examples_df).filter("(prediction = 1) = heads").count()
        == out_of_fold_df.count()
        == 200
    )
    assert out_of_fold_df.filter("(margin > 0) = heads").count() < 130


def test_edge_case_rows_are_scored_independently(spark, chain):
    long_text = prose(100_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} grobble"),
        (None, "smiteyou"),
        (5, "grobble"),
        (5, "grobble"),
    ]
    scored = (
        score_toxicity(with_clashing_columns(table(spark, rows)), chain)
        .drop("text")
        .collect()
    )
    assert [row.toxic for row in scored] == [
        False,
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert (
        scored[0].score == scored[1].score
        and scored[5] == scored[6]
        and scored[0].fold == "theirs"
    )
    assert (
        not score_toxicity(table(spark, rows[5:]), chain, threshold=scored[5].score)
        .first()
        .toxic
    )
    assert score_toxicity(table(spark, []), chain).count() == 0


def test_chain_without_labels_flags_nothing(spark):
    untrained_chain = fit_chain(
        table(spark, []), table(spark, [], LABELS_SCHEMA), CATEGORIES[1:]
    )
    row = score_toxicity(table(spark, [(1, "grobble")]), untrained_chain).first()
    assert (row.score, row.toxic) == (pytest.approx(0.5), False)


def test_seed_words_categorize_only_toxic_documents(spark):
    documents_df = table(
        spark, [(1, "a Grobble."), (2, "a grobble"), (3, "grobbles"), (4, None)]
    )
    labels_df = table(spark, [(1, 1), (2, 0), (3, 1), (4, 1)], "doc_id long, toxic int")
    result_df = split_into_categories(documents_df, labels_df, {"rude": ["grobble"]})
    assert sorted(map(tuple, result_df.collect())) == [
        (1, True, 1),
        (2, False, 0),
        (3, False, 1),
    ]
