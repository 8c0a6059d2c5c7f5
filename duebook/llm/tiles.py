"""Split skewed similarity-search buckets across tasks without losing candidate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.sources.scratch import stage

BUCKET = "bucket"
SLICE_ROWS = 2_048

_SAMPLED_PER_SLICE = 32


def tile_skewed_buckets(
    entries: DataFrame,
    member_col: str,
    slice_rows: int = SLICE_ROWS,
    all_pairs: bool = True,
) -> DataFrame:
    """Split each ``bucket`` with more than about ``2 * slice_rows`` entries into tiles of about that size.

    A skewed bucket is salted into slices by hashing ``member_col``. Each pair of slices forms a tile, so any two of
    its entries still share one. Sizes are estimated from a sample of members; they affect only which tile a pair lands
    in, never whether it is compared. With ``all_pairs=False``, only adjacent slices are paired, at linear cost.
    """
    stride = max(1, slice_rows // _SAMPLED_PER_SLICE)
    sampled = entries.filter(F.pmod(F.xxhash64(member_col), F.lit(stride)) == 0)
    slice_counts = sampled.groupBy(BUCKET).agg(
        F.ceil(F.count("*") * stride / slice_rows).cast("int").alias("slices")
    )
    skewed_buckets = stage(slice_counts.filter(F.col("slices") > 2))
    if skewed_buckets.isEmpty():
        return entries

    num_slices = F.col("slices")
    slice_id = F.pmod(F.hash(member_col), num_slices)
    adjacent_ids = F.when(
        num_slices.isNotNull(),
        F.array(F.pmod(slice_id - 1, num_slices), F.pmod(slice_id + 1, num_slices)),
    )
    partner_ids = (
        F.array_remove(F.sequence(F.lit(0), num_slices - 1), slice_id)
        if all_pairs
        else adjacent_ids
    )
    replicated = entries.join(skewed_buckets, BUCKET, "left").withColumn(
        "partner", F.explode_outer(partner_ids)
    )
    tile_id = F.xxhash64(
        BUCKET, F.least(slice_id, "partner"), F.greatest(slice_id, "partner")
    )
    return replicated.withColumn(
        BUCKET, F.when(num_slices.isNull(), F.col(BUCKET)).otherwise(tile_id)
    ).select(*entries.columns)
