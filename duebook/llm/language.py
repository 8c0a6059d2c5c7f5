"""Language identification with error-correcting output codes.

Each language is assigned a codeword, and one binary character n-gram classifier predicts each bit, so a few dozen
classifiers cover hundreds of languages and tolerate individual bit errors. Decoding is loss-weighted (Escalera et al.,
"On the Decoding Process in Ternary Error-Correcting Output Codes", 2010): for each language, a bit is weighted by
its classifier's accuracy on that language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import apply_text_udf, to_struct_array
from duebook.llm.columns import TEXT, temp_column_name, expand_struct
from duebook.llm.linear import Learner, LinearModels
from duebook.llm.ngrams import Ngrams
from duebook.llm.training_sets import build_ngram_examples, sample_labels, with_texts

UNDETERMINED = "und"
LANGUAGE_NGRAMS = Ngrams(chars=(1, 2, 3), bits=15, letters_only=True)
LANGUAGE_LEARNER = Learner(penalty=1e-6, passes=20)
# A text is ambiguous if the probability gap between its top two languages is below this threshold.
MIN_MARGIN = 0.1

_PREDICTION_TYPE = "lang_pred string, score double, margin double, ambiguous boolean"
_MAX_EXHAUSTIVE_CLASSES = 6
_CODE_TRIALS = 200


@dataclass(frozen=True)
class LanguageModel:
    """One binary classifier per bit, plus ``codewords`` (-1 or 1) and ``bit_weights`` with one row per language."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    bit_weights: np.ndarray
    ngrams: Ngrams
    classifiers: LinearModels

    def bit_margins(self, texts: pa.Array) -> np.ndarray:
        return self.classifiers.margins(self.ngrams.of(texts))

    def losses(self, bit_margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each text's bit margins against each codeword."""
        is_set = self.codewords > 0
        set_bit_loss = np.einsum(
            "tb,lb->tl", np.logaddexp(0, -bit_margins), self.bit_weights * is_set
        )
        return set_bit_loss + np.einsum(
            "tb,lb->tl", np.logaddexp(0, bit_margins), self.bit_weights * ~is_set
        )

    def verdicts(self, texts: pa.Array, min_margin: float) -> pa.StructArray:
        # Column 0 represents "undetermined" and is the argmax only when every language has zero probability.
        probs = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            losses = self.losses(self.bit_margins(texts))
            # Any two codewords differ in about half of their bits, and each of those bits estimates the same odds.
            likelihoods = np.exp(
                (losses.min(axis=1, keepdims=True) - losses)
                / (1 + self.codewords.shape[1] // 2)
            )
            probs[:, 1:-1] = likelihoods / likelihoods.sum(axis=1, keepdims=True)
        probs[
            ~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        ] = 0
        second_best, best = np.sort(probs)[:, -2:].T
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                probs.argmax(axis=1)
            ),
            score=best,
            margin=best - second_best,
            ambiguous=(best - second_best < min_margin) | (best == 0),
        )


def build_code_matrix(num_classes: int) -> np.ndarray:
    """Build a matrix of well-separated codewords (-1 or 1), one row per class.

    For a small number of classes, use the exhaustive code of all binary splits. Otherwise, pick the best of many random
    balanced codes of ``10 * log2(num_classes)`` bits, as in Allwein et al., "Reducing Multiclass to Binary" (2000).
    """
    if num_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, 2 ** max(num_classes - 1, 0))
        return np.where(splits >> np.arange(num_classes)[:, None] & 1, 1.0, -1.0)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], num_classes)[:, None],
        math.ceil(10 * math.log2(num_classes)),
    )
    rng = np.random.default_rng(0)
    candidate_codes = (rng.permuted(balanced_code, axis=0) for _ in range(_CODE_TRIALS))
    return min(
        candidate_codes,
        key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max(),
    )


def fit_language_model(
    documents: DataFrame,
    max_rows: int = 6_000,
    ngrams: Ngrams = LANGUAGE_NGRAMS,
    learner: Learner = LANGUAGE_LEARNER,
) -> LanguageModel:
    """Train a model to predict ``lang`` on at most ``max_rows`` documents, balanced across languages.

    Documents missing an id, language or text are skipped. With no training data, the model always predicts ``und``.
    """
    labelled_df = with_texts(
        sample_labels(documents, ["lang"], max_rows, balance="lang"), documents
    )
    languages = np.array(
        sorted(row.lang for row in labelled_df.select("lang").distinct().collect())
    )
    codewords = build_code_matrix(len(languages))
    examples = build_ngram_examples(labelled_df, ngrams)
    bit_labels = (
        F.col("lang").isin(languages[signs > 0].tolist()) for signs in codewords.T
    )
    classifiers = LinearModels.of(
        [learner.fit(examples, label, ngrams.width) for label in bit_labels]
    )
    model = LanguageModel(
        tuple(languages.tolist()),
        codewords,
        np.ones_like(codewords),
        ngrams,
        classifiers,
    )
    return (
        replace(model, bit_weights=_compute_bit_weights(model, labelled_df))
        if codewords.size
        else model
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add a document-level ``lang_pred``, its probability as ``score``, and its ``margin`` over the next language.

    A text is ``ambiguous`` if the margin is below ``min_margin``; ties are broken alphabetically. Null texts and
    texts without letters are ``und`` and ambiguous, with score 0. Duplicate rows are preserved.
    """
    return expand_struct(
        documents,
        apply_text_udf(
            lambda texts: model.verdicts(texts, min_margin), _PREDICTION_TYPE, TEXT
        ),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return the documents unambiguously in one of ``languages`` (default: all the model's languages), unchanged."""
    temp_col = temp_column_name()
    prediction = apply_text_udf(
        lambda texts: model.verdicts(texts, min_margin), _PREDICTION_TYPE, TEXT
    )
    is_allowed = F.col(temp_col)["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return (
        documents.withColumn(temp_col, prediction)
        .filter(is_allowed & ~F.col(temp_col)["ambiguous"])
        .drop(temp_col)
    )


def _compute_bit_weights(model: LanguageModel, labelled_df: DataFrame) -> np.ndarray:
    """Compute each bit classifier's accuracy per language, normalised to a mean of 1 in every row."""

    def predict_margins(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.bit_margins(texts)), pa.list_(pa.float64()))

    margins_df = labelled_df.select(
        "lang",
        F.posexplode(apply_text_udf(predict_margins, "array<double>", TEXT)).alias(
            "bit", "margin"
        ),
    )
    rates_df = margins_df.groupBy("lang", "bit").agg(
        (F.count_if(F.col("margin") > 0) + 0.5) / (F.count("*") + 1)
    )
    positive_rates = np.zeros_like(model.codewords)
    for language, bit, rate in rates_df.collect():
        positive_rates[model.languages.index(language), bit] = rate
    accuracy = np.where(model.codewords > 0, positive_rates, 1 - positive_rates)
    return accuracy / accuracy.mean(axis=1, keepdims=True)
