"""64-bit SimHash fingerprints (Charikar, 2002) as Spark aggregates."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.columns import let

BITS = 64
SHINGLE_WORDS = 4
FINGERPRINT = "fingerprint"

# Each 64-bit sum packs two 32-bit counters, one per hash bit, so 32 sums cover all 64 bits. No array is long enough
# to overflow a counter.
_HALF = BITS // 2
_BOTH_HALVES = 1 + 2**_HALF
_FLAG_BIT = 30


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Hash each word shingle with XXH64 after lowercasing A-Z. A text shorter than ``shingle_words`` is one shingle."""

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                F.concat_ws(" ", F.slice(words, start, shingle_words))
            ),
        )
        return F.when(F.size(words) > 0, hashes)

    normalized_text = F.translate(
        text, string.ascii_uppercase + "\t\n\v\f\r", string.ascii_lowercase + " " * 5
    )
    return let(F.array_remove(F.split(normalized_text, " "), ""), hash_shingles)


def simhash(df: DataFrame, hashes: Column, *keys: Column | str) -> DataFrame:
    """Group by ``keys`` and compute each group's ``fingerprint``: the bits set in over half of its ``hashes``.

    ``hashes`` is an array of 64-bit hashes, one per feature. If it is null or empty, the fingerprint is 0.
    """
    features = df.select(*keys, F.explode_outer(hashes).alias("feature"))
    key_cols = features.columns[:-1]
    features = features.withColumn("feature", F.coalesce("feature", F.lit(0)))
    bit_counts = (
        F.expr(f"sum(feature >>> {bit} & {_BOTH_HALVES}) AS votes_{bit}")
        for bit in range(_HALF)
    )
    # Adding this bias to a count carries into the flag bit if and only if the count is a majority. Computing two bits
    # per expression keeps the generated code small enough for the JVM to compile.
    bias = F.expr(
        f"({2**_FLAG_BIT - 1} - (count(*) >> 1)) * {_BOTH_HALVES} AS head_start"
    )
    flags = (
        f"((votes_{bit} + head_start) >>> {_FLAG_BIT} & {_BOTH_HALVES}) << {bit}"
        for bit in range(_HALF)
    )
    return (
        features.groupBy(*key_cols)
        .agg(bias, *bit_counts)
        .select(*key_cols, F.expr(" | ".join(flags)).alias(FINGERPRINT))
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def to_signed_long(mask: int) -> int:
    """Reinterpret an unsigned 64-bit mask as a signed long."""
    return mask - (mask >> (BITS - 1) << BITS)
