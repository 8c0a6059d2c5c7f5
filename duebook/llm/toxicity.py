"""Multi-label toxicity classification with a chain of linear classifiers.

Abuse categories are correlated, so each classifier uses the text's n-grams and the probabilities from all earlier
classifiers (Read et al., "Classifier Chains for Multi-label Classification", 2011). Training uses out-of-fold
probabilities, whose errors match those on unseen text; in-sample probabilities would be given too much weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.batches import apply_text_udf, to_struct_array
from duebook.llm.columns import DOC_ID, TEXT, expand_struct
from duebook.llm.linear import Learner, LinearModels, sigmoid
from duebook.llm.ngrams import Ngrams, SelectedNgrams
from duebook.llm.simhash import shingle_hashes
from duebook.llm.training_sets import (
    FEATURES,
    build_ngram_examples,
    sample_labels,
    materialize_examples,
    with_texts,
)
from duebook.sources.scratch import stage

# Use binary features, since one slur makes even a long text toxic. Character n-grams catch inflected forms.
TOXICITY_NGRAMS = Ngrams(
    words=(1,), chars=(5,), bits=21, letters_only=True, presence=True
)
TOXICITY_LEARNER = Learner(penalty=1e-5, passes=20)
# Maximum size and minimum log-likelihood ratio for the vocabulary shared by all classifiers and folds.
MAX_SELECTED_NGRAMS = 4_096
MIN_EVIDENCE = 10

# Common English words for three abuse categories, used to derive category labels from binary toxicity labels.
SEED_WORDS = {
    "insult": ("cretin", "dumb", "fool", "idiot", "imbecile", "moron", "stupid"),
    "contempt": (
        "clown",
        "disgrace",
        "failure",
        "loser",
        "pathetic",
        "useless",
        "worthless",
    ),
    "dehumanising": (
        "disgusting",
        "filth",
        "garbage",
        "parasite",
        "scum",
        "trash",
        "vermin",
    ),
}


@dataclass(frozen=True)
class ClassifierChain:
    """One classifier per category. ``couplings[i, j]`` is classifier i's weight on the probability from earlier j."""

    categories: tuple[str, ...]
    ngrams: SelectedNgrams
    links: LinearModels
    couplings: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margins = self.links.margins(self.ngrams.of(texts))
        probs = np.zeros_like(margins)
        for index, weights in enumerate(self.couplings):
            probs[:, index] = sigmoid(margins[:, index] + (probs * weights).sum(axis=1))
        return probs


def split_into_categories(
    documents: DataFrame,
    labels: DataFrame,
    seeds: Mapping[str, Sequence[str]] = SEED_WORDS,
    max_rows: int = 8_000,
) -> DataFrame:
    """Derive category labels from the binary ``toxic`` label for at most ``max_rows`` documents.

    A toxic document is assigned every category for which it contains a seed word. Seed words are used only for
    labelling; the chain learns its own vocabulary.
    """
    words = F.split(F.lower(TEXT), r"\P{L}+")
    is_toxic = F.col("toxic").cast("boolean")
    categories = (
        (is_toxic & F.arrays_overlap(words, F.lit(list(terms)))).alias(name)
        for name, terms in seeds.items()
    )
    return with_texts(sample_labels(labels, ["toxic"], max_rows), documents).select(
        DOC_ID, *categories, "toxic"
    )


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 8_000,
    folds: int = 3,
    ngrams: Ngrams = TOXICITY_NGRAMS,
    learner: Learner = TOXICITY_LEARNER,
) -> ClassifierChain:
    """Fit a classifier chain to the ``categories`` of ``labels``, in that order, on at most ``max_rows`` documents.

    Rows with a null label or a missing or empty text are dropped. If none remain, all probabilities are 0.5.
    """
    label_cols = [f"label_{index}" for index in range(len(categories))]
    sample = sample_labels(labels, categories, max_rows).toDF(DOC_ID, *label_cols)
    labelled = _deduplicate_texts(with_texts(sample, documents), label_cols)
    vocab = _select_informative_ngrams(labelled, label_cols, ngrams)
    examples = build_ngram_examples(labelled, vocab, folds)

    models = []
    for index, label_col in enumerate(label_cols[:-1]):
        model, scored = learner.cross_fit(
            examples, F.col(label_col), vocab.width + index, folds
        )
        models.append(model)
        examples = _with_probability_as_feature(scored, vocab.width + index)
    models.append(
        learner.fit(examples, F.col(label_cols[-1]), vocab.width + len(models))
    )

    weights = np.zeros((len(models), vocab.width + len(models)), np.float32)
    for index, model in enumerate(models):
        weights[index, : vocab.width + index] = model.coefficients.toArray()
    classifiers = LinearModels(
        weights[:, : vocab.width],
        np.array([model.intercept for model in models], np.float32),
    )
    return ClassifierChain(
        tuple(categories), vocab, classifiers, weights[:, vocab.width :]
    )


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add ``p_<category>`` for each category, their maximum as ``score``, and ``toxic`` (``score > threshold``).

    Each row is scored independently on its full text, so duplicates are preserved. A null or empty text is scored
    like a text with no in-vocabulary n-grams. A score equal to the threshold is not toxic.
    """
    prob_cols = [f"p_{category}" for category in chain.categories]

    def score_batch(texts: pa.Array) -> pa.Array:
        probabilities = chain.probabilities(texts)
        score = probabilities.max(axis=1)
        return to_struct_array(
            score=score,
            toxic=score > threshold,
            **dict(zip(prob_cols, probabilities.T)),
        )

    result_type = ", ".join(
        ["score double", "toxic boolean", *(f"`{name}` double" for name in prob_cols)]
    )
    return expand_struct(documents, apply_text_udf(score_batch, result_type, TEXT))


def _deduplicate_texts(labelled: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Keep one text per minimum shingle hash and label combination, to avoid overfitting to near-duplicates."""
    window = Window.partitionBy(
        F.array_min(shingle_hashes(F.col(TEXT))), *categories
    ).orderBy(TEXT, DOC_ID)
    return stage(
        labelled.withColumn("copy", F.row_number().over(window))
        .filter("copy = 1")
        .drop("copy")
    )


def _select_informative_ngrams(
    labelled: DataFrame, categories: Sequence[str], ngrams: Ngrams
) -> SelectedNgrams:
    """Select the n-grams that are overrepresented in at least one category, by log-likelihood ratio."""
    counts = [
        F.count_if(F.col(name).cast("boolean")).alias(name) for name in categories
    ]
    counts.append(F.count("*").alias("texts"))
    totals = labelled.agg(*counts).first()

    def compute_llr(name: str) -> Column:
        base_rate = (totals[name] + 1) / (totals["texts"] + 2)
        rate = F.col(name) / (F.col("texts") + 1e-6)
        kl_divergence = rate * F.log(rate / base_rate) + (1 - rate) * F.log(
            (1 - rate) / (1 - base_rate)
        )
        return F.when(rate > base_rate, F.col("texts") * kl_divergence)

    indices = apply_text_udf(
        lambda texts: ngrams.of(texts).vectors().field("indices"), "array<int>", TEXT
    )
    doc_freqs = (
        labelled.select(F.explode_outer(indices).alias("column"), *categories)
        .groupBy("column")
        .agg(*counts)
    )
    scored = doc_freqs.select(
        "column", F.array_max(F.array(*map(compute_llr, categories))).alias("evidence")
    ).dropna()
    best = (
        scored.filter(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "column")
        .limit(MAX_SELECTED_NGRAMS)
    )
    return SelectedNgrams(
        ngrams, np.array(sorted(row.column for row in best.collect()), np.uint32)
    )


def _with_probability_as_feature(scored: DataFrame, num_features: int) -> DataFrame:
    sized = VectorSizeHint(
        inputCol=FEATURES, size=num_features, handleInvalid="optimistic"
    ).transform(scored)
    with_probability = sized.withColumn(
        "probability", 1 / (1 + F.exp(-F.col("margin")))
    )
    extended = VectorAssembler(
        inputCols=[FEATURES, "probability"], outputCol="extended"
    ).transform(with_probability)
    examples = extended.drop(FEATURES, "margin", "probability").withColumnRenamed(
        "extended", FEATURES
    )
    return materialize_examples(examples.withMetadata(FEATURES, {}))
