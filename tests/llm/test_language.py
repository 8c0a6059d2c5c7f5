"""Tests for language identification, using synthetic languages."""

from dataclasses import replace

import numpy as np
import pytest

from duebook.llm.language import (
    build_code_matrix,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from duebook.llm.linear import LinearModels
from tests.llm.corpus import SYLLABLES, by_id, prose, table, with_clashing_columns

LANGUAGES = list(SYLLABLES)
SCHEMA = "doc_id long, text string, lang string"


def examples(doc_ids):
    language_by_id = {doc_id: LANGUAGES[doc_id % 4] for doc_id in doc_ids}
    return [
        (doc_id, prose(3 + doc_id % 40, doc_id, language), language)
        for doc_id, language in language_by_id.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (500, None, "zz"),
        (501, "", "zz"),
        (502, "kaki", None),
        (None, "kaki", "zz"),
        *examples([0, 0]),
    ]
    return fit_language_model(
        with_clashing_columns(table(spark, examples(range(200)) + edge_cases, SCHEMA))
    )


@pytest.mark.parametrize(
    ("classes", "bits", "apart"),
    [(2, 1, 1), (4, 7, 4), (6, 31, 16), (7, 29, 13), (100, 67, 19)],
)
def test_code_matrix_meets_min_hamming_distance_and_has_no_constant_bits(
    classes, bits, apart
):
    code_matrix = build_code_matrix(classes)
    assert (
        code_matrix.shape == (classes, bits)
        and (abs(code_matrix.sum(axis=0)) < classes).all()
    )
    assert ((bits - code_matrix @ code_matrix.T) / 2)[
        np.triu_indices(classes, 1)
    ].min() >= apart


def test_identifies_held_out_texts_regardless_of_input_label(spark, model):
    rows = examples(range(1_000, 1_100))
    actual = by_id(
        identify_languages(
            table(spark, [(doc_id, text, "aa") for doc_id, text, _ in rows], SCHEMA),
            model,
        )
    )
    assert model.languages == tuple(LANGUAGES)
    assert all(
        actual[doc_id].lang_pred == lang and not actual[doc_id].ambiguous
        for doc_id, _, lang in rows
    )
    assert all(0.5 < row.score <= 1 for row in actual.values())


def test_decoding_corrects_single_bit_errors(model):
    for language_index, codeword in enumerate(model.codewords):
        flipped_margins = 3 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.losses(flipped_margins).argmin(axis=1) == language_index).all()


def test_decoding_weights_bits_by_reliability(model):
    tied_margins = (model.codewords[:1] + model.codewords[1:2]) * 2
    differing_bits = model.codewords[0] != model.codewords[1]
    weights = np.ones_like(model.bit_weights)
    weights[1, differing_bits] = 0.5
    assert replace(model, bit_weights=weights).losses(tied_margins).argmin() == 1


def test_tie_is_flagged_ambiguous_and_resolves_to_first_language(spark, model):
    zero_classifiers = LinearModels(
        0 * model.classifiers.weights, 0 * model.classifiers.intercepts
    )
    uniform_model = replace(
        model, classifiers=zero_classifiers, bit_weights=np.ones_like(model.bit_weights)
    )
    row = identify_languages(table(spark, [(1, "kaki")]), uniform_model).first()
    assert (row.lang_pred, row.score, row.ambiguous) == (
        "aa",
        pytest.approx(0.25),
        True,
    )
    assert filter_by_language(table(spark, [(1, "kaki")]), uniform_model).count() == 0


def test_handles_edge_case_rows(spark, model):
    mixed_text = f"{prose(20_000, 1, 'aa')} {prose(100_000, 1, 'dd')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 😀"),
        (4, mixed_text),
        (None, prose(9, 1, "bb")),
    ]
    rows += [(5, "chéqué")] * 2
    documents = with_clashing_columns(table(spark, rows))
    actual = identify_languages(documents, model).drop("text").collect()
    assert [row.lang_pred for row in actual] == [
        "und",
        "und",
        "und",
        "dd",
        "bb",
        "cc",
        "cc",
    ]
    assert [(row.score, row.ambiguous) for row in actual[:3]] == [(0, True)] * 3
    assert filter_by_language(documents, model).collect() == documents.collect()[3:]
    assert [
        row.doc_id for row in filter_by_language(documents, model, ["cc"]).collect()
    ] == [5, 5]
    assert identify_languages(table(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("known", "expected"), [([], ("und", 0.0)), (examples([1]), ("bb", 1.0))]
)
def test_handles_models_trained_on_zero_or_one_language(spark, known, expected):
    row = identify_languages(
        table(spark, [(1, "kaki")]), fit_language_model(table(spark, known, SCHEMA))
    ).first()
    assert (row.lang_pred, row.score) == expected
