"""Forecast of daily payment counts for the rest of the month."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.aggregates import total
from duebook.functions.dates import through_date
from duebook.operators.columns import union_by_name
from duebook.period import DEFAULT_AS_OF, month_end
from duebook.sources import feeds
from duebook.sources.scratch import stage
from duebook.sources.tables import Source, open_tables

# Length of the latest period. Each earlier period is twice as long as the next, and the earliest is unbounded.
PERIOD_DAYS = 28
PERIODS = 8


def month_end_forecast(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    half_life_days: float = 56.0,
) -> DataFrame:
    """Return the forecast and actual payment counts for each day of the month after ``as_of``.

    A Poisson regression on all daily counts through ``as_of`` estimates weekday and week-of-month effects, since
    payments cluster after payday. Sample weights decay exponentially with a half-life of ``half_life_days``. Each
    past period has its own baseline level, and the level of the last four weeks is carried forward.
    """
    day, end_date = F.col("day"), month_end(as_of)
    observed = stage(
        feeds.payments(open_tables(spark, source))
        .filter(through_date(day, end_date))
        .groupBy(day)
        .count()
    )
    # Days before the feed's first payment are missing data, so they must not be zero-filled.
    date_spine = observed.agg(
        F.explode(F.sequence(F.least(F.min(day), F.lit(as_of)), F.lit(end_date))).alias(
            "day"
        )
    )
    counts = (
        union_by_name([observed, date_spine])
        .groupBy(day)
        .agg(total("count").alias("actual_payments"))
    )
    age = F.greatest(F.datediff(F.lit(as_of), day), F.lit(0))
    days = stage(counts).withColumns(
        {
            "features": _calendar_features(age),
            "weight": F.pow(0.5, age / half_life_days),
        }
    )

    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="actual_payments",
        weightCol="weight",
        regParam=1e-4,
        tol=1e-4,
    )
    model = regression.fit(days.filter(through_date(day, as_of)))
    return model.transform(days.filter(day > F.lit(as_of))).select(
        day.alias("payment_day"),
        F.round("prediction", 3).alias("forecast_payments"),
        "actual_payments",
    )


def _calendar_features(age: Column) -> Column:
    """One-hot encode the period, weekday and week of month, dropping the first level of each."""
    factors = [
        (F.least(F.floor(F.log2(age / PERIOD_DAYS + 1)), F.lit(PERIODS - 1)), PERIODS),
        (F.weekday("day"), 7),
        (F.floor((F.dayofmonth("day") - 1) / 7), 5),
    ]
    indicators = (
        (factor == level).cast("double")
        for factor, num_levels in factors
        for level in range(1, num_levels)
    )
    return array_to_vector(F.array(*indicators))
