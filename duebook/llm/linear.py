"""Logistic regression training with Spark ML, and batch scoring with the fitted weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.ngrams import SparseRows
from duebook.llm.training_sets import FEATURES, FOLD, materialize_examples
from duebook.operators.columns import union_by_name


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class LinearModels:
    """A collection of linear models, one per row of ``weights``."""

    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def of(cls, models: Sequence[LogisticRegressionModel]) -> LinearModels:
        weights = np.array(
            [model.coefficients.toArray() for model in models], np.float32
        )
        return cls(weights, np.array([model.intercept for model in models], np.float32))

    def margins(self, features: SparseRows) -> np.ndarray:
        """Return the log-odds of each row under each model."""
        return features.times(self.weights) + self.intercepts


@dataclass(frozen=True)
class Learner:
    """A logistic regression trainer with an L2 ``penalty`` and at most ``passes`` iterations."""

    penalty: float
    intercept: bool = True
    passes: int = 30

    def fit(
        self,
        examples: DataFrame,
        label: Column,
        num_features: int,
        weight: Column | None = None,
    ) -> LogisticRegressionModel:
        """Fit a model that predicts ``label`` from the ``features`` column of materialised examples."""
        weight = F.lit(1.0) if weight is None else weight
        train_df = examples.select(
            FEATURES, label.cast("double").alias("label"), weight.alias("weight")
        )
        estimator = LogisticRegression(
            regParam=self.penalty,
            standardization=False,
            fitIntercept=self.intercept,
            maxIter=self.passes,
            weightCol="weight",
        )
        num_partitions = max(1, len(examples.inputFiles()))
        return estimator.fit(
            train_df.union(
                _build_anchor_examples(examples.sparkSession, num_features)
            ).coalesce(num_partitions)
        )

    def cross_fit(
        self, examples: DataFrame, label: Column, num_features: int, folds: int
    ) -> tuple[LogisticRegressionModel, DataFrame]:
        """Return a model fitted on all examples, and the examples with their out-of-fold ``margin``."""
        if folds < 2:
            raise ValueError("out-of-fold predictions need at least two folds")
        training_sets = [
            examples,
            *(examples.filter(F.col(FOLD) != fold) for fold in range(folds)),
        ]
        full_model, *fold_models = (
            self.fit(train_df, label, num_features) for train_df in training_sets
        )
        predictions = (
            model.transform(examples.filter(F.col(FOLD) == fold))
            for fold, model in enumerate(fold_models)
        )
        margin = F.unwrap_udt("rawPrediction")["values"][1]
        return full_model, union_by_name(predictions).select(
            *examples.columns, margin.alias("margin")
        )


def fit_platt_scaling(
    scored_df: DataFrame, margin: Column, label: Column
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate a margin to the log-odds of ``label``.

    As in Platt, "Probabilistic Outputs for Support Vector Machines" (1999), the 0/1 targets are smoothed
    using the class counts to avoid overconfidence on small, well-separated samples.
    """
    scored_df = materialize_examples(
        scored_df.select(
            array_to_vector(F.array(margin)).alias(FEATURES), label.alias("positive")
        )
    )
    num_rows, num_pos = scored_df.agg(F.count("*"), F.count_if("positive")).first()
    target = F.when(F.col("positive"), (num_pos + 1) / (num_pos + 2)).otherwise(
        1 / (num_rows - num_pos + 2)
    )
    outcomes = F.stack(F.lit(2), F.lit(1), target, F.lit(0), 1 - target).alias(
        "outcome", "share"
    )
    model = Learner(penalty=0.0, passes=20).fit(
        scored_df.select(FEATURES, outcomes), F.col("outcome"), 1, F.col("share")
    )
    return float(model.coefficients[0]), model.intercept


def _build_anchor_examples(spark: SparkSession, num_features: int) -> DataFrame:
    """Build synthetic examples of both classes, with extreme feature values of both signs and negligible weight.

    They keep the fit well-defined when a class is missing or the input is empty. They also roughly equalise feature
    variances: Spark ML optimises over standardised features, and would otherwise fit the rarest n-grams first.
    """
    feature_value = (F.col("id") % 2 - 0.5) * 2e8
    label = (F.col("id") >= 2).cast("double")
    return spark.range(4, numPartitions=1).select(
        array_to_vector(F.array_repeat(feature_value, num_features)),
        label,
        F.lit(1e-12),
    )
