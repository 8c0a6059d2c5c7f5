"""Training, persistence, scoring and evaluation of binary classifiers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.aggregates import total
from duebook.operators.grids import build_spine
from duebook.session import run_concurrently
from duebook.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

SCORE_DIGITS = 6
# Floating-point sums across partitions vary slightly between runs. Rounding the weights makes scores reproducible.
_WEIGHT_DIGITS = 5
_ROC_DIGITS = 4
_INTERCEPT_TERM = "(intercept)"


@dataclass(frozen=True)
class LogisticScorer:
    """A logistic regression over named numeric columns.

    It is stored as an auditable table of weights and applied as a native Spark expression.
    """

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        reg_param: float = 0.01,
    ) -> LogisticScorer:
        """Fit the model on all ``examples``. They are read twice, so it is best to stage them first.

        One all-zero example per class is added as a prior. This keeps the fit well-defined when the training
        data is empty or has only one class.
        """
        zero_features = dict.fromkeys(features, F.lit(0))
        prior = build_spine(
            examples.sparkSession, label, F.lit([False, True])
        ).withColumns(zero_features)
        training = (
            examples.select(label, *features)
            .unionByName(prior)
            .select(
                F.col(label).cast("double").alias("label"),
                array_to_vector(F.array(*features)).alias("features"),
            )
        )
        model = LogisticRegression(
            regParam=reg_param, tol=1e-5, aggregationDepth=3
        ).fit(training)
        weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
        return cls(round(model.intercept, _WEIGHT_DIGITS), dict(zip(features, weights)))

    @classmethod
    def load(cls, outputs: OutputFolder, name: str) -> LogisticScorer:
        """Load the model that :meth:`save` wrote under ``name``."""
        weights = dict(
            outputs.spark.read.parquet(
                outputs.location(f"{name}_model").pattern
            ).collect()
        )
        return cls(weights.pop(_INTERCEPT_TERM), weights)

    def save(self, outputs: OutputFolder, name: str) -> None:
        """Write the table ``<name>_model``, with one row for the intercept and one per feature."""
        terms = {_INTERCEPT_TERM: self.intercept, **self.weights}
        rows = F.arrays_zip(
            F.lit(list(terms)).alias("feature"),
            F.lit(list(terms.values())).alias("weight"),
        )
        outputs.write_table(
            f"{name}_model", build_spine(outputs.spark, "term", rows).select("term.*")
        )

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the model's feature columns."""
        terms = (
            f"{weight!r}D * `{feature}`" for feature, weight in self.weights.items()
        )
        log_odds = F.expr(" + ".join(terms)) + self.intercept
        return F.round(1 / (1 + F.exp(-log_odds)), SCORE_DIGITS)

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add :meth:`probability` as a column."""
        return df.withColumn(output_col, self.probability())


def quality(scored: DataFrame, label: str) -> DataFrame:
    """Return one row with the example count, positive rate, mean score, Brier score and ROC AUC.

    AUC is computed from a score histogram with at most 10,001 bins, which avoids sorting the examples.
    """
    outcome = F.col(label).cast("int")
    histogram = scored.groupBy(F.round("score", _ROC_DIGITS).alias("level")).agg(
        F.sum(outcome).alias("yes"),
        F.sum(1 - outcome).alias("no"),
        F.sum("score").alias("scores"),
        F.sum((F.col("score") - outcome) ** 2).alias("squared_errors"),
    )

    def make_state(negatives: Column, pairs: Column) -> Column:
        return F.struct(negatives.alias("no"), pairs.alias("ordered_pairs"))

    def add_bucket(acc: Column, bucket: Column) -> Column:
        return make_state(
            acc["no"] + bucket["no"],
            acc["ordered_pairs"] + bucket["yes"] * (acc["no"] + bucket["no"] / 2),
        )

    buckets = F.sort_array(F.collect_list(F.struct("level", "yes", "no")))
    concordant_pairs = F.aggregate(
        buckets, make_state(F.lit(0.0), F.lit(0.0)), add_bucket
    )["ordered_pairs"]
    num_examples = total("yes") + total("no")
    return histogram.agg(
        num_examples.alias("examples"),
        F.try_divide(total("yes"), num_examples).alias("share_of_yes"),
        F.try_divide(F.sum("scores"), num_examples).alias("mean_score"),
        F.try_divide(F.sum("squared_errors"), num_examples).alias("brier_score"),
        F.try_divide(concordant_pairs, total("yes").cast("double") * total("no")).alias(
            "roc_area"
        ),
    )


def save_model_and_metrics(
    scorer: LogisticScorer,
    holdout: DataFrame,
    label: str,
    outputs: OutputFolder,
    name: str,
) -> None:
    """Save the model as ``<name>_model`` and the metrics for the scored holdout set as ``<name>_quality``."""

    def write_metrics() -> None:
        metrics = outputs.write_table(
            f"{name}_quality", quality(holdout, label)
        ).first()
        log.info("%s on held-out rows: %s", name, metrics.asDict())

    run_concurrently(
        outputs.spark,
        lambda task: task(),
        [write_metrics, lambda: scorer.save(outputs, name)],
    )
