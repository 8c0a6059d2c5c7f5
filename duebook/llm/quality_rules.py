"""A quality filter that combines heuristic rules with a calibrated n-gram classifier.

The rules reject texts that are too short or too repetitive. A logistic regression on hashed word and character
n-grams classifies the rest. It is calibrated on out-of-fold margins, so a fixed probability threshold has the same
meaning regardless of the training labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import apply_text_udf, to_struct_array
from duebook.llm.columns import TEXT, expand_struct
from duebook.llm.linear import Learner, LinearModels, fit_platt_scaling, sigmoid
from duebook.llm.ngrams import Ngrams
from duebook.llm.text_counts import compute_text_counts
from duebook.llm.training_sets import build_ngram_examples, sample_labels, with_texts

QUALITY_NGRAMS = Ngrams(words=(1, 2), chars=(2, 3), bits=16)
QUALITY_LEARNER = Learner(penalty=1e-5)

_RESULT_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a text must meet to be kept. All bounds are inclusive."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression with Platt scaling already applied to its weights."""

    ngrams: Ngrams
    regression: LinearModels

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.regression.margins(self.ngrams.of(texts))[:, 0])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    folds: int = 3,
    ngrams: Ngrams = QUALITY_NGRAMS,
    learner: Learner = QUALITY_LEARNER,
) -> QualityModel:
    """Fit a calibrated classifier for ``labels.quality == 1`` on at most ``max_rows`` labelled documents.

    Label rows with a null value or a missing or empty text are dropped. If none remain, the model always predicts
    0.5, so filtering depends only on the rules.
    """
    is_good = F.col("quality").cast("int") == 1
    examples = build_ngram_examples(
        with_texts(sample_labels(labels, ["quality"], max_rows), documents),
        ngrams,
        folds,
    )
    model, scored = learner.cross_fit(examples, is_good, ngrams.width, folds)
    slope, offset = fit_platt_scaling(scored, F.col("margin"), is_good)
    uncalibrated = LinearModels.of([model])
    return QualityModel(
        ngrams,
        LinearModels(
            slope * uncalibrated.weights, slope * uncalibrated.intercepts + offset
        ),
    )


def apply_quality_rules(
    documents: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add the :func:`compute_text_counts` columns, ``base_failed``, ``kept`` and the model's ``probability``.

    ``base_failed`` flags texts that are too short or too repetitive; these are never kept. A null or empty text has
    counts of 0 and fails. Each row is evaluated independently on its full text, so duplicate rows are preserved.
    """

    def evaluate_quality(texts: pa.Array) -> pa.Array:
        counts = compute_text_counts(texts)
        probability = model.probabilities(texts)
        is_short = counts["n_words"] < thresholds.min_words
        fails_rules = is_short | (
            100 * counts["n_repeat_words"]
            > thresholds.max_repeat_percent * counts["n_words"]
        )
        passes_filter = ~fails_rules & (probability >= thresholds.min_probability)
        return to_struct_array(
            **counts,
            base_failed=fails_rules,
            kept=passes_filter,
            probability=probability,
        )

    return expand_struct(
        documents, apply_text_udf(evaluate_quality, _RESULT_TYPE, TEXT)
    )
