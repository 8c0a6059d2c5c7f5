"""Call answer probability model, used for dialer scheduling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.keys import KEY, phone_digits
from duebook.models.scoring import LogisticScorer, save_model_and_metrics
from duebook.operators.columns import drop_null_keys
from duebook.operators.skew import salted_join
from duebook.period import DEFAULT_AS_OF, month_start
from duebook.sources import feeds
from duebook.sources.outputs import OutputFolder
from duebook.sources.scratch import stage
from duebook.sources.tables import Source, open_tables

# Start hours of the afternoon and evening.
DAY_PARTS = (12, 17)
# Smoothing strength: at this many attempts, a group's observed answer rate and its prior have equal weight.
PRIOR_ATTEMPTS = 5
# Maps each historical answer rate to its grouping keys and the prior rate it is smoothed toward.
ANSWER_RATES = {
    "customer_rate": ([KEY], "overall_rate"),
    "number_rate": ([KEY, "phone"], "customer_rate"),
    "day_part_rate": ([KEY, "day_part"], "customer_rate"),
}


def call_answer_model(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the predicted answer probability and actual outcome of each call attempt from this month onward.

    The model is trained only on earlier months. Its features are the customer's answer rates (overall, by phone
    number and by day part), the hour of day and the attempt number.
    """
    attempts = stage(
        _build_call_attempts(
            feeds.calls(open_tables(spark, source)), month_start(as_of)
        )
    )
    features = {
        **{
            f"{rate}_odds": F.log(F.col(rate) / (1 - F.col(rate)))
            for rate in ANSWER_RATES
        },
        **{
            f"hour_{hour}": (F.hour("start_date") == hour).cast("int")
            for hour in range(24)
        },
        "attempt": F.log(F.greatest("attempt_num", F.lit(1))),
        "attempt_unknown": F.col("attempt_num").isNull().cast("int"),
    }
    examples = stage(_with_answer_rates(attempts)).withColumns(features)

    scorer = LogisticScorer.fit(examples.filter("is_past"), list(features), "answered")
    scored = scorer.score(examples.filter(~F.col("is_past"))).select(
        KEY, "start_date", "score", "answered"
    )
    save_model_and_metrics(
        scorer, scored, "answered", OutputFolder(spark, output_dir), "call_answers"
    )
    return scored


def _build_call_attempts(calls: DataFrame, first_scored_day: date) -> DataFrame:
    """Deduplicate calls to one row per customer and start time, choosing features independently of the outcome."""
    hour = F.hour("start_date")
    return (
        drop_null_keys(calls, "start_date")
        .groupBy(KEY, "start_date")
        .agg(
            F.min(F.xxhash64(phone_digits(F.col("mobile_number")))).alias("phone"),
            F.min("attempt_num").alias("attempt_num"),
            F.bool_or("answered").alias("answered"),
        )
        .withColumns(
            {
                "day_part": sum((hour >= start).cast("int") for start in DAY_PARTS),
                "is_past": F.col("start_date") < F.lit(first_scored_day),
            }
        )
    )


def _with_answer_rates(attempts: DataFrame) -> DataFrame:
    """Add the ``ANSWER_RATES`` columns. Past attempts get leave-one-out rates to prevent target leakage."""
    history = attempts.filter("is_past")
    counts = [F.count("*").alias("tries"), F.count_if("answered").alias("answers")]
    totals = history.agg(*counts).first()
    with_rates = attempts.withColumn(
        "overall_rate", F.lit((totals.answers + 1) / (totals.tries + 2))
    )

    def leave_one_out(count_col: str, is_counted: Column) -> Column:
        return F.zeroifnull(count_col) - (F.col("is_past") & is_counted).cast("int")

    for name, (keys, prior_col) in ANSWER_RATES.items():
        smoothed_answers = leave_one_out(
            "answers", F.col("answered")
        ) + PRIOR_ATTEMPTS * F.col(prior_col)
        rate = smoothed_answers / (leave_one_out("tries", F.lit(True)) + PRIOR_ATTEMPTS)
        joined = salted_join(
            with_rates,
            history.groupBy(*keys).agg(*counts),
            keys,
            "left",
            keys_from=attempts,
        )
        with_rates = joined.withColumn(name, rate).drop("tries", "answers")
    return with_rates
