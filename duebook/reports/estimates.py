"""Approximate dashboard metrics from small mergeable sketches, which avoid shuffling every customer."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.features.logins import filter_in_collections
from duebook.functions.dates import in_calendar_month, truncate_to_month
from duebook.functions.keys import KEY
from duebook.functions.labels import label_or
from duebook.functions.parsing import AMOUNT_TYPE
from duebook.operators.columns import drop_null_keys, drop_nulls, union_by_name
from duebook.operators.skew import find_frequent_keys, merge_group
from duebook.period import DEFAULT_AS_OF
from duebook.sources import feeds
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Source, open_tables

# 2**14 HyperLogLog buckets give a standard error of 0.8% using at most 16 kB.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a normalized rank error below 0.15%.
QUANTILE_SKETCH_SIZE = 2_048
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ACTIVE_WINDOWS = (1, 7, 30)
HEAVY_HITTER_SHARE = 0.0005


def approx_customers_reached(spark: SparkSession, source: Source) -> DataFrame:
    """Count answered calls and estimate distinct customers by campaign and region, with ``(all)`` subtotals."""
    dimensions = ["campaign_name", "circle"]
    partial_aggregates = (
        drop_null_keys(feeds.calls(open_tables(spark, source)).filter("answered"))
        .groupBy(*map(label_or, dimensions), merge_group())
        .agg(F.count("*").alias("connects"), _customer_sketch())
    )
    cube = partial_aggregates.cube(*dimensions).agg(
        F.sum("connects").alias("connects"),
        _estimate_where(F.lit(True)).alias("customers_estimate"),
    )
    return cube.fillna("(all)", dimensions)


def approx_active_app_users(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, 7-day and 30-day active app users among the customers in collections.

    One sketch is stored per day, so the sketches can also be merged to estimate any other date range.
    """
    tables = open_tables(spark, source)
    login_counts = (
        drop_null_keys(feeds.logins(tables), "create_date").groupBy(KEY, "day").count()
    )
    grouped_by_day = filter_in_collections(
        login_counts, tables["collection_view"]
    ).groupBy("day")
    sketches = OutputFolder(spark, output_dir).write_table(
        "daily_login_sketches",
        grouped_by_day.agg(F.sum("count").alias("logins"), _customer_sketch()),
    )
    age_days = F.col("age")
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVE_WINDOWS) - 1)))
        )
        .groupBy(F.date_add("day", age_days).alias("login_day"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("logins"))).alias("logins"),
            *(
                _estimate_where(age_days < days).alias(f"active_{days}d")
                for days in ACTIVE_WINDOWS
            ),
        )
        .filter(F.col("logins").isNotNull())
    )


def approx_payment_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment amounts per month and channel.

    The sketch stores integer cents, so every estimate is an actual payment amount.
    """
    cents = (F.col("amt_payment") * 100).cast("long")
    sketches = (
        drop_nulls(feeds.payments(open_tables(spark, source)), "day", "amt_payment")
        .groupBy(
            truncate_to_month(F.col("day")).alias("payment_month"),
            label_or("payment_channel"),
            merge_group(),
        )
        .agg(
            F.count("*").alias("lines"),
            F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("payment_month", "payment_channel")
        .agg(
            F.sum("lines").alias("payment_count"),
            F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def estimate_quantile(rank: float) -> Column:
        return (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
                "decimal(20,0)"
            )
            / 100
        ).cast(AMOUNT_TYPE)

    return sketches.withColumns(
        {name: estimate_quantile(rank) for name, rank in QUANTILES.items()}
    ).drop("sketch")


def approx_most_dialled(
    spark: SparkSession, source: Source, *, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the most frequently dialled accounts (heavy hitters) without counting calls for every customer.

    Every id with at least ``share`` of all calls is reported, and none with less than half of that: the
    threshold is midway between the two, and the sketch error is smaller than the distance to either bound.
    """
    heavy_hitters = find_frequent_keys(
        feeds.calls(open_tables(spark, source)), KEY, 0.75 * share
    )
    return heavy_hitters.toDF(KEY, "calls_estimate", "total_calls")


def approx_feed_overlap(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the union and intersection sizes of the month's active customers for each pair of feeds."""
    tables = feeds.with_month_calls(open_tables(spark, source), as_of)
    feed = F.col("feed")
    sketches = (
        union_by_name(
            read(tables).select(F.lit(name).alias("feed"), KEY, "day")
            for name, read in feeds.FEED_READERS.items()
        )
        .filter(in_calendar_month(F.col("day"), as_of))
        .groupBy("feed", merge_group())
        .agg(_customer_sketch())
    )

    def estimate_overlap(feed_a: str, feed_b: str) -> Column:
        union_size = _estimate_where(feed.isin(feed_a, feed_b))
        intersection_size = (
            _estimate_where(feed == feed_a)
            + _estimate_where(feed == feed_b)
            - union_size
        )
        return F.struct(
            F.lit(feed_a).alias("feed_a"),
            F.lit(feed_b).alias("feed_b"),
            union_size.alias("either_estimate"),
            F.least(F.greatest(intersection_size, F.lit(0)), union_size).alias(
                "both_estimate"
            ),
        )

    pairs = F.array(
        *(
            estimate_overlap(a, b)
            for a, b in combinations(sorted(feeds.FEED_READERS), 2)
        )
    )
    return sketches.agg(pairs.alias("pairs")).select(F.inline("pairs"))


def _customer_sketch() -> Column:
    return F.hll_sketch_agg(KEY, DISTINCT_SKETCH_BITS).alias("sketch")


def _estimate_where(condition: Column) -> Column:
    """Estimate distinct customers by merging the sketches in a group that match ``condition``."""
    return F.hll_sketch_estimate(F.hll_union_agg(F.when(condition, F.col("sketch"))))
