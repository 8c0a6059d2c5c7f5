"""Joins between feeds, lookups and per-customer tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.keys import KEY
from duebook.operators.columns import drop_colliding_columns, union_by_name
from duebook.operators.skew import salted_join

MAX_BROADCAST_ROWS = 100_000
# Maximum number of keys worth pushing down to a scan as an IN filter.
MAX_PUSHDOWN_KEYS = 1_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows. The scan stops once the limit is exceeded."""
    return df.offset(max_rows).isEmpty()


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if the lookup has at most ``max_rows`` rows. Larger ones fall back to a shuffle join."""
    return F.broadcast(lookup_df) if is_small(lookup_df, max_rows) else lookup_df


def restrict_to_members(df: DataFrame, members: DataFrame, key: str = KEY) -> DataFrame:
    """Keep rows whose key is in ``members``. Duplicate keys in ``members`` do not duplicate output rows."""
    return salted_join(df, members.select(key).distinct(), [key], "left_semi").select(
        df.columns
    )


def push_down_key_filter(df: DataFrame, wanted: DataFrame, key: str = KEY) -> DataFrame:
    """Pre-filter ``df`` to the keys in ``wanted`` if ``wanted`` is small. The caller must still join.

    The filter is pushed down to the scan, which can skip most of a table that is sorted by the key.
    """
    keys = [row[0] for row in wanted.select(key).take(MAX_PUSHDOWN_KEYS + 1)]
    return df.filter(F.col(key).isin(keys)) if len(keys) <= MAX_PUSHDOWN_KEYS else df


def filter_to_customers(aggregated_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter an aggregate to the ids in ``customers``, which must be distinct.

    This deliberately avoids a semi join, which Spark may push below the aggregation, where it would run
    against the raw feed and its hot keys.
    """
    return aggregated_df.join(customers.select(KEY), KEY)


def with_roster_flag(aggregated_df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add an ``on_roster`` flag to an aggregate; it is false for a null id."""
    return aggregated_df.join(
        roster.withColumn("on_roster", F.lit(True)), KEY, "left"
    ).fillna({"on_roster": False})


def align_to_roster(features: DataFrame, roster: DataFrame | None) -> DataFrame:
    """Left-join ``features`` onto the roster's ids, or return it unchanged if ``roster`` is None."""
    return (
        features if roster is None else roster.select(KEY).join(features, KEY, "left")
    )


def merge_features(feature_dfs: Iterable[DataFrame], key: str = KEY) -> DataFrame:
    """Merge DataFrames that have one row per key and disjoint feature columns, keeping all keys.

    This is equivalent to chained full outer joins, which would shuffle the growing result at every step.
    A union followed by an aggregation by key needs only one shuffle.
    """
    unioned_df = union_by_name(feature_dfs)
    aggregates = (
        F.any_value(name, ignoreNulls=True).alias(name)
        for name in unioned_df.columns
        if name != key
    )
    return unioned_df.groupBy(key).agg(*aggregates)


def attach_features(
    base_df: DataFrame, feature_dfs: Iterable[DataFrame], key: str = KEY
) -> DataFrame:
    """Left-join DataFrames onto ``base_df`` in order. If column names collide, the first column is kept."""
    for feature_df in feature_dfs:
        base_df = base_df.join(
            drop_colliding_columns(feature_df, base_df.columns, key), key, "left"
        )
    return base_df
