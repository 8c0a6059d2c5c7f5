"""Segment customers by this month's behaviour, so that each segment can get its own treatment."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.features.comments import filter_month_comments
from duebook.features.master import build_master_view
from duebook.features.roster import build_roster
from duebook.functions.keys import KEY
from duebook.operators.joins import attach_features
from duebook.period import DEFAULT_AS_OF
from duebook.session import run_concurrently
from duebook.sources.outputs import OutputFolder
from duebook.sources.scratch import stage
from duebook.sources.tables import Source, open_tables

NUM_SEGMENTS = 6
NUM_RESTARTS = 6
COUNT_COLUMNS = ("payment_count_this_month", "mtd_comment_count", "MTD_AI", "MTD_CI")
FEATURE_COLUMNS = ("uses_app", *COUNT_COLUMNS)


def customer_segments(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    segments: int = NUM_SEGMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster roster customers by app usage and log-transformed payment, comment, call and connect counts.

    There are few distinct feature vectors, so k-means is fitted on those, weighted by customer count. The
    best of several restarts is used. Each segment's size and feature means are written to ``segment_profiles``.
    """
    tables = open_tables(spark, source)
    comments = filter_month_comments(tables["collection_comment_data"], as_of)
    master = attach_features(
        build_master_view(
            tables, as_of, build_roster(tables), ["logins", "payments", "calls"]
        ),
        [comments.groupBy(KEY).agg(F.count("*").alias("mtd_comment_count"))],
    )
    uses_app = (F.col("app_login") == "Yes").cast("int").alias("uses_app")
    customers = stage(master.select(KEY, uses_app, *COUNT_COLUMNS).fillna(0))

    feature_vector = _standardised_features(customers)
    training_df = stage(
        customers.groupBy(*FEATURE_COLUMNS)
        .count()
        .select(feature_vector.alias("point"), "count")
    )
    if (num_clusters := min(segments, training_df.count())) > 1:
        predictions = _fit_best_kmeans(training_df, num_clusters).transform(
            customers.withColumn("point", feature_vector)
        )
    else:
        predictions = customers.withColumn("segment", F.lit(0))

    profiles = predictions.groupBy("segment").agg(
        F.count("*").alias("customers"),
        *(F.avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS),
    )
    OutputFolder(spark, output_dir).write_table("segment_profiles", profiles)
    return predictions.select(KEY, "segment")


def _standardised_features(customers: DataFrame) -> Column:
    """Return a vector of the five features, scaled to zero mean and unit variance. Constant features become 0."""
    features = [F.col("uses_app"), *map(F.log1p, COUNT_COLUMNS)]
    stats = customers.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    )
    return array_to_vector(F.array(*scaled))


def _fit_best_kmeans(training_df: DataFrame, k: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        column_params = {
            "featuresCol": "point",
            "weightCol": "count",
            "predictionCol": "segment",
        }
        # One initialisation step per cluster finds enough distinct centroids even with very few points.
        return KMeans(
            k=k, seed=seed, initSteps=k, maxIter=50, tol=0.01, **column_params
        ).fit(training_df)

    models = run_concurrently(training_df.sparkSession, fit, range(NUM_RESTARTS))
    return min(models, key=lambda model: round(model.summary.trainingCost, 6))
