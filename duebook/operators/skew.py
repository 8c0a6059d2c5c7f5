"""Hot key detection and salted joins for skewed feeds.

A house account or a placeholder id can make up a third of all rows. Classifying a key as hot only affects
partitioning, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.keys import KEY

# A key is hot if it has at least this many rows and would fill this fraction of an average shuffle partition.
HOT_KEY_MIN_ROWS = 1_000
HOT_PARTITION_SHARE = 0.1
# Upper bound on the number of hot keys, regardless of the partition count.
MAX_HOT_KEYS = 5_000

# With a million input partitions, both merge stages handle about a thousand sketches per task.
_MERGE_GROUPS = 1_024
_SALTS_PER_PARTITION = 16
_SALT = "_salt"


def merge_group() -> Column:
    """Return a grouping column for partially merging per-partition sketches, so that no task merges them all."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group")


def find_frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find the keys whose estimated share of the non-null rows is at least ``min_share``.

    Returns ``key``, ``estimate`` and the exact ``total``. Fixed-size frequent-items sketches are built in
    a single pass, which avoids shuffling by key. The estimation error is less than a third of
    ``min_share * total``.
    """
    top_k = 2 * math.ceil(1 / min_share)
    max_items_tracked = F.lit(6 * top_k)
    partial_sketches = (
        df.filter(F.col(key).isNotNull())
        .groupBy(merge_group())
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(key), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to merge, produces no rows.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_keys = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    estimates = merged_sketch.select(F.inline(top_keys).alias(key, "estimate"), "total")
    return estimates.filter(F.col("estimate") >= F.col("total") * min_share)


def find_hot_keys(df: DataFrame, key: str = KEY) -> dict:
    """Map each hot value of ``key`` to its share of the rows. The minimum share bounds the result size."""
    min_share = max(HOT_PARTITION_SHARE / _get_shuffle_partitions(df), 1 / MAX_HOT_KEYS)
    hot_keys_df = find_frequent_keys(df, key, min_share).filter(
        F.col("estimate") >= HOT_KEY_MIN_ROWS
    )
    return {
        value: estimate / total
        for value, estimate, total in sorted(hot_keys_df.collect())
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup with one row per join key, salting each hot key in proportion to its frequency.

    Only the lookup rows of hot keys are replicated. The salt is a hash of the row and its input partition
    id, so exact duplicates are distributed too, and task retries partition the rows deterministically.
    ``keys_from`` is a DataFrame with the keys of ``df`` that is cheaper to scan for hot keys. A streaming
    DataFrame can't be scanned for hot keys, so it is salted only if ``keys_from`` is provided.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join can't be of type {how}: it would repeat lookup rows"
        )
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    keys_df = (df if keys_from is None else keys_from).select(key_hash.alias("code"))
    hot_keys = {} if keys_df.isStreaming else find_hot_keys(keys_df, "code")
    if not hot_keys:
        return df.join(lookup_df, list(on), how)

    salt_counts = [
        math.ceil(share * _SALTS_PER_PARTITION * _get_shuffle_partitions(df))
        for share in hot_keys.values()
    ]
    salt_count_by_hash = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<long>"), F.lit(salt_counts)
    )
    num_salts = F.when(
        key_hash.isin(list(hot_keys)), salt_count_by_hash[key_hash]
    ).otherwise(1)
    salted_df = df.withColumn(
        _SALT, F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, _SALT], how).drop(_SALT)


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates to each row without shuffling a whole group to one task. Null keys are dropped.

    The aggregates are partially computed before the shuffle and joined back on the key and a salt derived
    from ``salt_by``. A group's result is replicated only for the salts that the group uses.
    """
    salted_df = df.withColumn(
        _SALT,
        F.pmod(
            F.xxhash64(salt_by),
            F.lit(_SALTS_PER_PARTITION * _get_shuffle_partitions(df)),
        ),
    )
    aggregated_df = salted_df.groupBy(key).agg(
        *aggregates, F.collect_set(_SALT).alias(_SALT)
    )
    return salted_df.join(
        aggregated_df.withColumn(_SALT, F.explode(_SALT)), [key, _SALT]
    ).drop(_SALT)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
