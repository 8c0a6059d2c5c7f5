"""MinHash signatures of character n-grams (Broder, 1997) as Spark aggregates, with LSH banding for candidate lookup."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.settings import setting
from duebook.llm.simhash import to_signed_long

HASHES, BANDS, BAND_SIZE = 64, 64, 4
GRAM = "gram"
# A signature stores 8 bits of each minimum hash, and a sketch stores 4.
SIGNATURE = [f"signature_{cell}" for cell in range(HASHES // 8)]
SKETCH = [f"sketch_{cell}" for cell in range(HASHES // 16)]

# Updating an aggregate costs far more than hashing, so batch several n-grams into each update.
_RUNS_PER_ROW = 8
_LOW_HALVES = 0x0F0F0F0F0F0F0F0F
_LOW_BITS = 0x1111111111111111


def minhash(df: DataFrame, text_col: str, *keys: str) -> DataFrame:
    """Compute a MinHash signature of character n-grams for each distinct ``keys`` and ``gram`` (the n-gram size).

    The text is padded so that its first and last characters appear in as many n-grams as the others.
    """
    padding = F.repeat(F.lit(" "), F.col(GRAM) - 1)
    # Fixed-width code units let substring extract an n-gram without scanning the text from the start.
    encoded_df = df.select(
        *keys,
        GRAM,
        F.encode(F.concat(padding, text_col, padding), "UTF-16BE").alias("units"),
    )
    encoded_df = encoded_df.withColumn("last", F.length("units") - 2 * F.col(GRAM) + 1)
    offsets_df = encoded_df.withColumn(
        "start", F.explode(F.expr(f"sequence(1, last, {2 * _RUNS_PER_ROW})"))
    )
    hashes = {
        f"run_{step}": F.expr(
            f"xxhash64(substring(units, least(start + {2 * step}, last), 2 * {GRAM})) >>> 32"
        )
        for step in range(_RUNS_PER_ROW)
    }
    hashed_df = offsets_df.withColumns(hashes)
    min_hashes = (
        F.expr(
            f"min(least({', '.join(f'{name} * {factor}L & {2**32 - 1}' for name in hashes)})) AS least_{i}"
        )
        for i, factor in enumerate(
            random.Random(0).sample(range(2**30 + 1, 2**31, 2), HASHES)
        )
    )
    signature_columns = (
        F.expr(
            " | ".join(
                f"(least_{8 * cell + byte} >> 8 & 255) << {8 * byte}"
                for byte in range(8)
            )
        ).alias(name)
        for cell, name in enumerate(SIGNATURE)
    )
    # A 32-bit hash times a 31-bit factor can't overflow, so disable ANSI mode to skip the expensive overflow check.
    with setting(df.sparkSession, "spark.sql.ansi.enabled", "false"):
        return (
            hashed_df.groupBy(*keys, GRAM)
            .agg(*min_hashes)
            .select(*keys, GRAM, *signature_columns)
        )


def _sketch_expressions() -> list[str]:
    return [
        f"{low} & {_LOW_HALVES} | ({high} & {_LOW_HALVES}) << 4 AS {name}"
        for name, low, high in zip(SKETCH, SIGNATURE[::2], SIGNATURE[1::2])
    ]


def with_sketch(signatures: DataFrame) -> DataFrame:
    """Add the sketch columns derived from each row's signature."""
    return signatures.selectExpr("*", *_sketch_expressions())


def _band_masks(band: int) -> list[int]:
    """Return one bitmask per signature column, selecting the bits that belong to this band."""
    band_mask = sum(
        255 << 8 * i for i in random.Random(band).sample(range(HASHES), BAND_SIZE)
    )
    return [
        to_signed_long((band_mask >> 64 * cell) % 2**64)
        for cell in range(len(SIGNATURE))
    ]


def banded(signatures: DataFrame, bands: Sequence[int], key_col: str) -> DataFrame:
    """Explode each row into one row per band, replacing its signature with an LSH bucket key and a sketch.

    The low bits of the key hold the band index.
    """

    def build_masks_sql(band: int) -> str:
        return (
            f"array({', '.join(f'{value}L' for value in (*_band_masks(band), band))})"
        )

    key_sql = f"xxhash64({GRAM}, {', '.join(f'{name} & masks[{cell}]' for cell, name in enumerate(SIGNATURE))})"
    key_sql = f"{key_sql} & {-BANDS} | coalesce(masks[{len(SIGNATURE)}], 0)"
    exploded_df = signatures.withColumn(
        "masks", F.explode(F.expr(f"array({', '.join(map(build_masks_sql, bands))})"))
    )
    return exploded_df.selectExpr(
        f"{key_sql} AS {key_col}",
        *_sketch_expressions(),
        *signatures.drop(GRAM, *SIGNATURE).columns,
    )


def is_first_shared_band(left_col: str, right_col: str, key_col: str) -> Column:
    """Check whether a key from ``banded`` belongs to the first band shared by two signatures (array columns)."""

    def build_match_sql(band: int) -> str:
        masks = ((cell, mask) for cell, mask in enumerate(_band_masks(band)) if mask)
        return " AND ".join(
            f"(({left_col}[{cell}] ^ {right_col}[{cell}]) & {mask}L) = 0"
            for cell, mask in masks
        )

    branches = " ".join(
        f"WHEN {build_match_sql(band)} THEN {band}L" for band in range(BANDS)
    )
    return F.expr(f"CASE {branches} END = pmod({key_col}, {BANDS})")


def count_matching_hashes(left_prefix: str, right_prefix: str) -> Column:
    """Count the matching hashes in two sketches, each identified by its column name prefix."""
    xor_exprs = (f"({left_prefix}{name} ^ {right_prefix}{name})" for name in SKETCH)
    mismatches = (
        f"bit_count(({bits} | {bits} >> 1 | {bits} >> 2 | {bits} >> 3) & {_LOW_BITS})"
        for bits in xor_exprs
    )
    return HASHES - F.expr(" + ".join(mismatches))
