"""Rank documents by quality with a Bradley-Terry model and select the top fraction of a corpus.

A document's strength is linear in its features, and the probability that it is preferred to another is the sigmoid
of the difference of their strengths. The weights are therefore fitted by logistic regression, without an intercept,
on the feature differences of preference pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.batches import apply_text_udf
from duebook.llm.columns import DOC_ID, TEXT
from duebook.llm.linear import Learner, LinearModels
from duebook.llm.ngrams import Ngrams, SparseRows
from duebook.llm.text_counts import compute_text_counts
from duebook.llm.training_sets import FEATURES, materialize_examples, with_texts
from duebook.operators.columns import drop_nulls
from duebook.sources.scratch import stage

RANKING_NGRAMS = Ngrams(words=(1,), chars=(1, 2), bits=15)
RANKING_LEARNER = Learner(penalty=1e-6, intercept=False)
MAX_PAIRS = 6_000

# Strengths are rounded to this many decimals. The features are bounded, so the number of distinct strengths is
# bounded regardless of corpus size, and an exact quantile can be computed from their histogram.
_DECIMALS = 3


@dataclass(frozen=True)
class Ranker:
    """A fitted Bradley-Terry model."""

    ngrams: Ngrams
    regression: LinearModels

    def strengths(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.regression.margins(_extract_features(texts, self.ngrams))[:, 0].round(
                _DECIMALS
            )
        )


def pairs_from_labels(sample: DataFrame, is_good: Column) -> DataFrame:
    """Build preference pairs (``winner``, ``loser``) from a bounded label sample, one per majority-class row.

    Every document is paired; minority-class documents are reused round-robin. A single-class sample yields no pairs.
    """
    index_in_class = (
        F.row_number().over(
            Window.partitionBy(is_good).orderBy(F.xxhash64(DOC_ID), DOC_ID)
        )
        - 1
    )
    indexed_labels = stage(
        sample.select(DOC_ID, is_good.alias("good"), index_in_class.alias("seat"))
    )
    num_good, num_bad = indexed_labels.agg(
        F.count_if("good"), F.count_if(~F.col("good"))
    ).first()
    join_key = F.pmod("seat", F.lit(max(1, min(num_good, num_bad)))).alias("table")
    winners = indexed_labels.filter("good").select(
        join_key, F.col(DOC_ID).alias("winner")
    )
    losers = indexed_labels.filter("NOT good").select(
        join_key, F.col(DOC_ID).alias("loser")
    )
    return winners.join(losers, "table").drop("table")


def fit_ranker(
    documents: DataFrame,
    pairs: DataFrame,
    max_pairs: int = MAX_PAIRS,
    ngrams: Ngrams = RANKING_NGRAMS,
    learner: Learner = RANKING_LEARNER,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` distinct (``winner``, ``loser``) pairs of document ids.

    Pairs with a null, missing or empty document are dropped. If no pairs remain, all strengths are 0.
    """
    pairs = drop_nulls(pairs, "winner", "loser").select("winner", "loser").distinct()
    pairs = stage(pairs.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs))
    texts = with_texts(
        pairs.select(F.explode(F.array("winner", "loser")).alias(DOC_ID)).distinct(),
        documents,
    )
    text_pairs = pairs.join(texts.toDF("winner", "better"), "winner").join(
        texts.toDF("loser", "worse"), "loser"
    )

    def subtract_features(winner_texts: pa.Array, loser_texts: pa.Array) -> pa.Array:
        loser_features = _extract_features(loser_texts, ngrams)
        return (
            _extract_features(winner_texts, ngrams)
            .plus(loser_features.keys, -loser_features.values)
            .vectors()
        )

    examples = materialize_examples(
        text_pairs.select(
            apply_text_udf(subtract_features, VectorUDT(), "better", "worse").alias(
                FEATURES
            )
        )
    )
    return Ranker(
        ngrams, LinearModels.of([learner.fit(examples, F.lit(1), ngrams.width)])
    )


def strength(ranker: Ranker) -> Column:
    """Compute the strength of each row's full text. A null or empty text has no features and scores 0."""
    return apply_text_udf(ranker.strengths, "double", TEXT)


def rank_documents(
    documents: DataFrame, ranker: Ranker, drop_share: float
) -> DataFrame:
    """Return each row's ``doc_id`` and ``strength``, the corpus-wide ``cutoff``, and a ``kept`` flag.

    The cutoff is the exact ``drop_share`` quantile of all strengths. Ties at the cutoff are kept, so at most that
    fraction is rejected. Rows are not deduplicated, and each duplicate counts towards the quantile.
    """
    if not 0 <= drop_share <= 1:
        raise ValueError("drop_share must be from 0 to 1")
    scored = stage(documents.select(DOC_ID, strength(ranker).alias("strength")))
    histogram = sorted(scored.groupBy("strength").count().collect())
    cum_counts = list(accumulate(count for _, count in histogram))
    candidate_cutoffs = (
        score
        for (score, _), count in zip(histogram, cum_counts)
        if count > drop_share * cum_counts[-1]
    )
    cutoff = next(candidate_cutoffs, math.inf)
    return scored.withColumns(
        {"cutoff": F.lit(cutoff), "kept": F.col("strength") >= cutoff}
    )


def _extract_features(texts: pa.Array, ngrams: Ngrams) -> SparseRows:
    """Extract n-gram features and add, on the same scale, three ratios that n-grams can't capture."""
    counts = compute_text_counts(texts)
    ratios = [
        counts["n_repeat_words"] / np.maximum(counts["n_words"], 1),
        counts["n_dup_lines"] / np.maximum(counts["n_words"], 1),
        counts["n_symbols"] / np.maximum(counts["word_chars"], 1),
    ]
    return ngrams.of(texts).plus_dense(np.sqrt(np.column_stack(ratios)))
