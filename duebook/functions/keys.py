"""Customer ID and phone number normalization, and row fingerprints for deduplication."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY = "customer_id"

_PLAIN_NUMBER = r"^[1-9][0-9]*\z"
_SURROUNDING_WHITESPACE = r"(?U)^\s+|\s+\z"
_ZERO_PADDED_NUMBER = r"^0*([0-9]+)(?:\.0+)?\z"


def normalize_key(raw_key: Column, numeric: bool = True) -> Column:
    """Normalize an ID by trimming whitespace and converting blank values to null.

    Spreadsheets turn ``123`` into ``00123`` or ``123.0``, so leading zeros and all-zero decimals are also
    stripped from integers unless ``numeric`` is false. Case is preserved.
    """
    text = raw_key.cast("string")
    cleaned = F.regexp_replace(text, _SURROUNDING_WHITESPACE, "")
    if numeric:
        cleaned = F.regexp_replace(cleaned, _ZERO_PADDED_NUMBER, "$1")
    # Fast path: nearly all IDs are already clean, and one regex match is several times cheaper than two replacements.
    return F.when(text.rlike(_PLAIN_NUMBER), text).when(text.rlike(r"(?U)\S"), cleaned)


def phone_digits(phone: Column) -> Column:
    """Strip non-digit characters from a phone number, returning null if it has no digits."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(phone.rlike(_PLAIN_NUMBER), phone).when(phone.rlike("[0-9]"), digits)


def row_fingerprint(*columns: Column) -> Column:
    """Return a 128-bit hash for deduplicating wide rows. Nulls compare equal.

    Spark's hash skips nulls, so each column's null flag is hashed too. Otherwise ``(x, null)``
    and ``(null, x)`` would collide.
    """
    hash_inputs = [*columns, *(column.isNull() for column in columns)]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("forward"),
        F.xxhash64(*reversed(hash_inputs)).alias("backward"),
    )
