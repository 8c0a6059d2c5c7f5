"""Per-customer payment anomaly detection, so outliers can be reviewed before they distort monthly totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.dates import truncate_to_month, through_date
from duebook.functions.keys import KEY
from duebook.functions.labels import has_status
from duebook.operators.columns import drop_null_keys
from duebook.operators.joins import broadcast_if_small
from duebook.operators.skew import salted_join
from duebook.period import DEFAULT_AS_OF, month_end, month_start
from duebook.sources import feeds
from duebook.sources.scratch import stage
from duebook.sources.tables import Source, open_tables

# Weight of the population prior, as a pseudo-count of payments. It stabilizes estimates for short histories.
PRIOR_PAYMENTS = 2
# Degrees of freedom of the Student's t-distribution used to score payment sizes and gaps.
_TAIL_WEIGHT = 4
_MIN_VARIANCE = 0.01
_BEHAVIOUR_FEATURES = ("size", "rhythm")


def payment_anomaly_scores(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score and rank each of the month's payments by how unusual it is for its customer.

    Baselines are estimated from non-bounced payments in earlier months. ``anomaly_score`` is the sum of three
    surprisals (negative log-likelihoods): payment size, payment mode (refunds count as a mode), and rhythm,
    the gap since the customer's previous payment. ``review_rank`` is 1 for the most anomalous payment, and
    ties share a rank.
    """
    payments = stage(
        _prepare_payment_lines(feeds.payments(open_tables(spark, source)), as_of)
    )
    payments = stage(
        salted_join(payments, _compute_log_payment_gaps(payments), [KEY, "day"])
    )
    is_current = F.col("day") >= F.lit(month_start(as_of))
    is_baseline = ~is_current & F.col("settled")

    profiles = stage(
        payments.filter(is_baseline)
        .groupBy(KEY)
        .agg(*map(_customer_moments, _BEHAVIOUR_FEATURES))
    )
    population = profiles.agg(*map(_population_moments, _BEHAVIOUR_FEATURES)).first()
    customer_modes = (
        payments.filter(is_baseline)
        .groupBy(KEY, "mode")
        .agg(F.count("*").alias("own_uses"))
    )
    population_modes = (
        payments.filter(is_baseline).groupBy("mode").agg(F.count("*").alias("all_uses"))
    )
    current = salted_join(payments.filter(is_current), profiles, [KEY], "left")
    current = salted_join(
        current,
        customer_modes,
        [KEY, "mode"],
        "left",
        keys_from=payments.filter(is_current),
    )
    current = current.join(broadcast_if_small(population_modes), "mode", "left")

    surprisals = {
        "size": _surprise("size", population["size"]),
        "mode": _mode_surprisal(population["size"].payments or 0),
        "rhythm": _surprise("rhythm", population["rhythm"]),
    }
    scored = current.select(
        "row_id",
        KEY,
        F.col("day").alias("payment_day"),
        "amount",
        "mode",
        F.round(F.expm1(_expected("size", population["size"])), 2).alias(
            "usual_amount"
        ),
        *(
            F.round(value, 3).alias(f"{feature}_surprise")
            for feature, value in surprisals.items()
        ),
    )
    components = {feature: F.col(f"{feature}_surprise") for feature in surprisals}
    max_surprisal = F.greatest(*components.values())
    score_cols = {
        "anomaly_score": F.round(sum(components.values()), 3),
        "main_reason": F.coalesce(
            *(
                F.when(value == max_surprisal, feature)
                for feature, value in components.items()
            )
        ),
    }
    return _with_review_rank(stage(scored.withColumns(score_cols)))


def _prepare_payment_lines(payments: DataFrame, as_of: date) -> DataFrame:
    amount = F.col("amt_payment")
    return drop_null_keys(
        payments.filter(through_date(F.col("day"), month_end(as_of)))
    ).select(
        "row_id",
        KEY,
        "day",
        amount.alias("amount"),
        F.coalesce(
            F.when(amount < 0, "refund"), F.lower("mode"), F.lit("unknown")
        ).alias("mode"),
        F.log1p(F.abs(amount)).alias("size"),
        (
            amount.isNotNull() & ~has_status(F.col("presentation_status"), "BOUNCED")
        ).alias("settled"),
    )


def _compute_log_payment_gaps(payments: DataFrame) -> DataFrame:
    """Compute log(days since the previous payment day / that day's payment count) per customer and day."""
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy(KEY).orderBy("day"))
    )
    return (
        payments.groupBy(KEY, "day")
        .count()
        .select(KEY, "day", F.log(gap_days / F.col("count")).alias("rhythm"))
    )


def _customer_moments(habit: str) -> Column:
    count = F.count(habit)
    sum_of_squares = F.var_pop(habit) * count
    return F.struct(
        count.alias("payments"),
        F.avg(habit).alias("mean"),
        sum_of_squares.alias("squares"),
    ).alias(f"usual_{habit}")


def _population_moments(habit: str) -> Column:
    """Aggregate the mean of customer means and the between-customer and within-customer variances."""
    moments = F.col(f"usual_{habit}")
    within_variance = F.try_divide(
        F.sum(moments["squares"]), F.sum(F.greatest(moments["payments"] - 1, F.lit(0)))
    )
    return F.struct(
        F.sum(moments["payments"]).alias("payments"),
        F.coalesce(F.avg(moments["mean"]), F.lit(0.0)).alias("mean"),
        F.greatest(F.var_pop(moments["mean"]), F.lit(_MIN_VARIANCE)).alias("between"),
        F.greatest(F.coalesce(within_variance, F.lit(1.0)), F.lit(_MIN_VARIANCE)).alias(
            "within"
        ),
    ).alias(habit)


def _credibility_weight(habit: str, prior: Row) -> Column:
    """Return the customer mean's weight against the population mean: 0 with no history, near 1 with a long one."""
    count = F.zeroifnull(f"usual_{habit}.payments")
    return count / (count + prior.within / prior.between)


def _expected(habit: str, prior: Row) -> Column:
    return prior.mean + _credibility_weight(habit, prior) * F.zeroifnull(
        F.col(f"usual_{habit}.mean") - prior.mean
    )


def _surprise(habit: str, prior: Row) -> Column:
    """Return a value's negative log-likelihood relative to the customer's most likely value, or 0 if it is null."""
    moments = F.col(f"usual_{habit}")
    variance = (F.zeroifnull(moments["squares"]) + PRIOR_PAYMENTS * prior.within) / (
        F.greatest(moments["payments"] - 1, F.lit(0)) + PRIOR_PAYMENTS
    )
    variance_of_mean = prior.between * (1 - _credibility_weight(habit, prior))
    z_squared = (F.col(habit) - _expected(habit, prior)) ** 2 / (
        variance + variance_of_mean
    )
    return F.zeroifnull((_TAIL_WEIGHT + 1) / 2 * F.log1p(z_squared / _TAIL_WEIGHT))


def _mode_surprisal(total_payments: int) -> Column:
    population_share = (F.zeroifnull("all_uses") + 1) / (total_payments + 1)
    smoothed_count = F.zeroifnull("own_uses") + PRIOR_PAYMENTS * population_share
    return F.log(
        (F.zeroifnull("usual_size.payments") + PRIOR_PAYMENTS) / smoothed_count
    )


def _with_review_rank(scored: DataFrame) -> DataFrame:
    """Add ``review_rank`` from cumulative payment counts per rounded score, which avoids a global sort."""
    histogram = scored.groupBy(
        truncate_to_month(F.col("payment_day")).alias("month"), "anomaly_score"
    ).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("month").orderBy(F.desc("anomaly_score"))
    )
    ranks = histogram.select(
        "anomaly_score", (cumulative_count - F.col("count") + 1).alias("review_rank")
    )
    return scored.join(broadcast_if_small(ranks), "anomaly_score").select(
        *scored.columns, "review_rank"
    )
