"""Test that skew-safe operators match their naive equivalents and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from duebook.errors import MissingColumnError, MissingKeyError
from duebook.operators.columns import require_columns, union_by_name, with_clean_key
from duebook.operators.joins import attach_features, broadcast_if_small, merge_features
from duebook.operators.sequences import SkewAwareWindow, explode_numbered_copies
from duebook.operators.skew import find_hot_keys, salted_join, with_group_aggregates
from tests.tables import to_multiset


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where key 0 has a third of the rows, all exact duplicates, and a few keys are null."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 50 != 1, row_id % 997 + 1)
    value = F.when(row_id % 3 == 0, 0).otherwise(row_id)
    return spark.range(30_000, numPartitions=16).select(
        key.alias("key"), value.alias("value")
    )


@pytest.fixture
def shuffle_joins_only(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert find_hot_keys(skewed, "key") == {0: pytest.approx(1 / 3, abs=0.01)}
    assert find_hot_keys(skewed.filter("key > 0"), "key") == {}
    assert find_hot_keys(skewed.filter("key < 0"), "key") == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 600, 2).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("extra")
    )
    assert to_multiset(salted_join(skewed, lookup_df, ["key"], how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("shuffle_joins_only")
def test_salted_join_distributes_duplicates_across_partitions(spark, skewed):
    joined_df = salted_join(skewed, spark.range(1000).toDF("key"), ["key"])
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0))
        .collect()
    )
    assert max(count for _, count in partition_counts) < 10_000 / 2


@pytest.mark.usefixtures("shuffle_joins_only")
def test_salted_join_partitioning_is_deterministic(spark, skewed):
    def collect_partition_assignments():
        return to_multiset(
            salted_join(skewed, spark.range(1000).toDF("key"), ["key"]).select(
                "*", F.spark_partition_id()
            )
        )

    assert collect_partition_assignments() == collect_partition_assignments()


def test_salted_join_supports_composite_keys_with_mixed_integer_types(spark, skewed):
    df = skewed.withColumn("part", (F.col("value") % 2).cast("int"))
    lookup_df = spark.range(1200).select(
        (F.col("id") % 600).alias("key"), F.floor(F.col("id") / 600).alias("part"), "id"
    )
    assert to_multiset(
        salted_join(df, lookup_df, ["key", "part"], "left")
    ) == to_multiset(df.join(lookup_df, ["key", "part"], "left"))


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "full")


def test_group_aggregates_match_window_aggregates(skewed):
    df = skewed.dropna()
    expected_df = df.withColumn("most", F.max("value").over(Window.partitionBy("key")))
    assert to_multiset(
        with_group_aggregates(df, "key", "value", F.max("value").alias("most"))
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("split", [None, "key = 'a'", "true"])
def test_skew_aware_window_matches_native_window(spark, split):
    rng = random.Random(5)
    steps = rng.sample(range(-99, 400), 300)
    rows = [(rng.choice("aab"), step, rng.choice([None, -2, 1, 5])) for step in steps]
    df = spark.createDataFrame(
        [*rows, ("a", None, 9), ("c", 1, 1)], "key string, step int, value int"
    )
    window = SkewAwareWindow(
        ["key"], ["step"], F.floor(F.col("step") / 7), split and F.expr(split)
    )
    aggregates = {
        name: (agg_fn, F.col("value"))
        for name, agg_fn in [("sum", F.sum), ("max", F.max), ("min", F.min)]
    }

    def apply_native_window(start, end):
        frame = Window.partitionBy("key").orderBy("step").rowsBetween(start, end)
        return df.withColumns(
            {
                name: agg_fn(value).over(frame)
                for name, (agg_fn, value) in aggregates.items()
            }
        )

    assert to_multiset(window.with_preceding(df, **aggregates)) == to_multiset(
        apply_native_window(Window.unboundedPreceding, -1)
    )
    assert to_multiset(window.with_following(df, **aggregates)) == to_multiset(
        apply_native_window(1, Window.unboundedFollowing)
    )


def test_exploded_copies_are_numbered_contiguously_across_pages(spark):
    sizes = [("a", 0, 9_999), ("a", 9_999, 1), ("a", 10_000, 25_001)]
    groups_df = spark.createDataFrame(sizes, "key string, before long, copies long")
    numbers = [
        row.number
        for row in explode_numbered_copies(
            groups_df, ["key"], "number", most_copies=25_001
        ).collect()
    ]
    assert sorted(numbers) == list(range(1, 35_002))


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(broadcast_if_small(spark.range(10), max_rows=10))
    assert not has_broadcast_hint(broadcast_if_small(spark.range(11), max_rows=10))


def test_merge_features_matches_full_outer_join(spark):
    left_df = spark.createDataFrame(
        [("1", 1), ("2", None)], "customer_id string, a int"
    )
    right_df = spark.createDataFrame(
        [("2", "x"), ("3", None)], "customer_id string, b string"
    )
    assert to_multiset(merge_features([left_df, right_df])) == to_multiset(
        left_df.join(right_df, "customer_id", "full")
    )


def test_attach_features_keeps_first_column_on_name_collision(spark):
    base_df = spark.createDataFrame([("1",), ("2",)], "customer_id string")
    first_df = spark.createDataFrame([("1", "first")], "customer_id string, x string")
    second_df = spark.createDataFrame(
        [("2", "second", 5), ("3", "second", 6)], "customer_id string, X string, y int"
    )
    assert to_multiset(attach_features(base_df, [first_df, second_df])) == to_multiset(
        [("1", "first", None), ("2", None, 5)]
    )


def test_union_aligns_columns_by_name(spark):
    first_df = spark.createDataFrame([("1", "a"), ("1", "a")], "id string, x string")
    second_df = spark.createDataFrame([("b", "2")], "y string, id string")
    assert to_multiset(union_by_name([first_df, second_df])) == to_multiset(
        [("1", "a", None), ("1", "a", None), ("2", None, "b")]
    )


def test_whole_number_float_ids_normalize_to_integer_strings(spark):
    df = spark.createDataFrame(
        [(12345678.0,), (700020156462.0,), (1.5,), (float("nan"),)],
        "customer_id double",
    )
    assert to_multiset(with_clean_key(df)) == to_multiset(
        [("12345678",), ("700020156462",), ("1.5",), (None,)]
    )


def test_require_columns_reports_missing_column_names(spark):
    df = spark.range(1).toDF("customer_id")
    with pytest.raises(MissingKeyError, match="user_id"):
        require_columns(df, "tickets", key="user_id")
    with pytest.raises(MissingColumnError, match="amt_payment"):
        require_columns(df, "payments", ["amt_payment"])
