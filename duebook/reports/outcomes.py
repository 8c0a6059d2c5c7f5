"""Contact outcome reports: distribution, history, transitions and recovery probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from duebook.errors import JobError
from duebook.features.outcomes import (
    PAID,
    REFUSED,
    STOP_CALLING,
    CommentLabels,
    OutcomeRanking,
)
from duebook.functions.aggregates import latest_row
from duebook.functions.dates import truncate_to_month, seconds_between
from duebook.functions.keys import KEY
from duebook.functions.labels import label_or, map_label
from duebook.operators.columns import drop_null_keys, drop_nulls
from duebook.operators.sequences import SkewAwareWindow
from duebook.operators.skew import find_hot_keys
from duebook.sources import feeds
from duebook.sources.outputs import OutputFolder
from duebook.sources.scratch import stage
from duebook.sources.tables import Source, Tables, open_tables

FINAL_OUTCOMES = (PAID, REFUSED, STOP_CALLING)
# Outcomes come from the label lookups, so their cardinality doesn't grow with the feed.
MAX_OUTCOMES = 1_000


def outcome_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count comments and customers per month and outcome, exposing labels missing from the outcome ranking."""
    tables = open_tables(spark, source)
    counts = (
        CommentLabels(tables)
        .with_outcome(drop_nulls(feeds.comments(tables), "create_date"))
        .groupBy(
            truncate_to_month(F.col("day")).alias("comment_month"), label_or("outcome")
        )
        .agg(
            F.count("*").alias("comment_count"),
            F.count_distinct(KEY).alias("customers"),
        )
    )
    month_total = F.sum("comment_count").over(Window.partitionBy("comment_month"))
    return counts.select(
        "comment_month",
        "outcome",
        OutcomeRanking.of(tables).priority(F.col("outcome")).alias("priority"),
        "comment_count",
        "customers",
        (F.col("comment_count") / month_total).alias("share_of_month"),
    )


def outcome_history(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's outcomes as contiguous validity periods (SCD Type 2) for point-in-time lookups."""
    steps, customer_window = _outcome_steps(open_tables(spark, source))
    changes = steps.filter(
        ~F.col("outcome").eqNullSafe(F.col("previous.outcome"))
    ).drop("previous")
    periods = customer_window.with_following(
        changes, valid_to=(F.min, F.col("create_date"))
    ).select(
        KEY,
        F.col("create_date").alias("valid_from"),
        "outcome",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    return OutputFolder(spark, output_dir).write_table("outcome_history", periods)


def outcome_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, probability and mean duration in hours of each outcome transition."""
    steps, _ = _outcome_steps(open_tables(spark, source))
    return _transition_probabilities(steps)


def outcome_recovery_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's probability of reaching Paid before a refusal or stop request, given its last outcome.

    The observed transitions are modelled as a Markov chain. Spark aggregates the feed into a transition matrix,
    whose size depends only on the number of labels, and the absorption probabilities are solved exactly.
    """
    steps, _ = _outcome_steps(open_tables(spark, source))
    probabilities = compute_payment_probabilities(
        _transition_probabilities(steps).take(MAX_OUTCOMES**2 + 1)
    )
    last_outcome = latest_row(F.col("create_date"), F.col("outcome"))["outcome"]
    accounts = steps.groupBy(KEY).agg(last_outcome.alias("last_outcome"))
    return accounts.withColumn(
        "paid_chance", map_label(F.col("last_outcome"), probabilities, 0.0)
    )


def compute_payment_probabilities(transitions: list[Row]) -> dict[str, float]:
    """Return the probability of ending at Paid for each outcome from which Paid is reachable."""
    outcomes = sorted(
        {
            PAID,
            *(row.from_outcome for row in transitions),
            *(row.to_outcome for row in transitions),
        }
    )
    if len(outcomes) > MAX_OUTCOMES:
        raise JobError(f"the comments use more than {MAX_OUTCOMES} different outcomes")
    outcome_index = {outcome: i for i, outcome in enumerate(outcomes)}
    matrix = np.zeros((len(outcomes), len(outcomes)))
    for row in transitions:
        if row.from_outcome not in FINAL_OUTCOMES:
            matrix[outcome_index[row.from_outcome], outcome_index[row.to_outcome]] = (
                row.probability
            )

    # Excluding outcomes that can't reach Paid removes closed cycles, so the linear system has a unique solution.
    is_paid = np.arange(len(outcomes)) == outcome_index[PAID]
    can_reach_paid = is_paid
    while (
        expanded := can_reach_paid | (matrix @ can_reach_paid > 0)
    ).sum() > can_reach_paid.sum():
        can_reach_paid = expanded
    submatrix = matrix[np.ix_(can_reach_paid, can_reach_paid)]
    solution = np.linalg.solve(
        np.eye(len(submatrix)) - submatrix, is_paid[can_reach_paid].astype(float)
    ).clip(0, 1)
    return {
        outcomes[i]: float(prob)
        for i, prob in zip(np.flatnonzero(can_reach_paid), solution)
    } | {PAID: 1.0}


def _outcome_steps(tables: Tables) -> tuple[DataFrame, SkewAwareWindow]:
    """Return one outcome per customer and timestamp with the ``previous`` one, plus the window used.

    If several outcomes share a timestamp, the maximum is kept.
    """
    comments = CommentLabels(tables).with_outcome(
        drop_null_keys(feeds.comments(tables), "create_date")
    )
    outcomes = stage(
        drop_nulls(comments, "outcome")
        .groupBy(KEY, "create_date")
        .agg(F.max("outcome").alias("outcome"))
    )
    window = SkewAwareWindow.by_time([KEY], ["create_date"], find_hot_keys(outcomes))
    return (
        window.with_preceding(
            outcomes, previous=(F.max, F.struct("create_date", "outcome"))
        ),
        window,
    )


def _transition_probabilities(steps: DataFrame) -> DataFrame:
    elapsed_seconds = seconds_between(
        F.col("previous.create_date"), F.col("create_date")
    )
    counts = (
        drop_nulls(steps, "previous")
        .groupBy(
            F.col("previous.outcome").alias("from_outcome"),
            F.col("outcome").alias("to_outcome"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.sum(elapsed_seconds).cast("double").alias("seconds"),
        )
    )
    transition_count = F.col("transitions")
    return counts.select(
        "from_outcome",
        "to_outcome",
        transition_count,
        (
            transition_count
            / F.sum(transition_count).over(Window.partitionBy("from_outcome"))
        ).alias("probability"),
        (F.col("seconds") / transition_count / 3600).alias("mean_hours"),
    )
