"""Size-limited training sets, sampled from a corpus without shuffling its texts.

Training examples stay on the executors. Only fitted weights are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import apply_text_udf
from duebook.llm.columns import DOC_ID, TEXT
from duebook.llm.ngrams import Ngrams, SelectedNgrams
from duebook.operators.columns import drop_nulls
from duebook.sources.scratch import stage

FEATURES = "features"
FOLD = "fold"
MAX_CLASSES = 1_000

_VALUES_PER_PARTITION = 1_500_000


def sample_labels(
    labels: DataFrame, columns: Sequence[str], max_rows: int, balance: str | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` labels by id hash, skipping rows with a null in the id or any of ``columns``.

    If ``balance`` names a column, each of its classes gets an equal share, limited by the rows available.
    """
    labels = drop_nulls(labels, DOC_ID, *columns).select(DOC_ID, *columns)
    stratum = F.col(balance).cast("string") if balance else F.lit("")
    sizes = dict(labels.groupBy(stratum).count().limit(MAX_CLASSES + 1).collect())
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"{balance} has more than {MAX_CLASSES} values")
    stratum_size = F.map_from_arrays(
        F.lit(list(sizes) or [""]), F.lit(list(sizes.values()) or [0])
    )[stratum]
    # The row's expected rank within its stratum when ordered by hash.
    rank = (F.xxhash64(DOC_ID) / 2.0**64 + 0.5) * stratum_size
    return (
        labels.filter(rank <= 2 * max_rows)
        .distinct()
        .orderBy(rank, DOC_ID, *columns)
        .limit(max_rows)
    )


def with_texts(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Join non-empty document texts to the output of :func:`sample_labels`, which is small enough to broadcast."""
    texts = documents.select(DOC_ID, TEXT).filter(F.col(TEXT) != "")
    return stage(
        texts.join(F.broadcast(sample), DOC_ID)
        .groupBy(*sample.columns)
        .agg(F.min(TEXT).alias(TEXT))
    )


def materialize_examples(examples: DataFrame) -> DataFrame:
    """Stage examples in as few partitions as their ``features`` need, since each costs a task per training pass."""
    staged = stage(examples)
    (num_values,) = staged.agg(
        F.zeroifnull(F.sum(F.size(F.unwrap_udt(FEATURES)["values"])))
    ).first()
    num_partitions = 1 + num_values // _VALUES_PER_PARTITION
    return (
        staged
        if len(staged.inputFiles()) == num_partitions
        else stage(staged.repartition(num_partitions))
    )


def build_ngram_examples(
    labelled: DataFrame, ngrams: Ngrams | SelectedNgrams, folds: int = 1
) -> DataFrame:
    """Convert labelled texts to labels, n-gram ``features`` and a ``fold``. Duplicate texts get the same fold."""
    features = apply_text_udf(
        lambda texts: ngrams.of(texts).vectors(), VectorUDT(), TEXT
    )
    examples = labelled.withColumns(
        {FEATURES: features, FOLD: F.pmod(F.xxhash64(TEXT), F.lit(folds))}
    )
    return materialize_examples(examples.drop(DOC_ID, TEXT))
