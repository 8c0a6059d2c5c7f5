"""Column expressions for mapping, matching and generating business labels."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder shown in reports for a null group label.
NO_LABEL = "(none)"


def map_label(label: Column, mapping: Mapping[str, float], default: float) -> Column:
    """Look up a label by exact match, returning ``default`` for unmapped or null labels."""
    lookup = F.map_from_arrays(
        F.lit(list(mapping)).cast("array<string>"), F.lit(list(mapping.values()))
    )
    return F.coalesce(F.try_element_at(lookup, label), F.lit(default))


def in_label_set(label: Column, labels: Collection[str]) -> Column:
    """Check whether the label exactly matches one of ``labels``. Returns false for null."""
    return F.coalesce(label.isin(sorted(labels)), F.lit(False))


def flag_label(
    condition: Column, true_label: str = "Yes", false_label: str = "No"
) -> Column:
    """Return ``true_label`` if the condition is true, or ``false_label`` if it is false or null."""
    return F.when(condition, true_label).otherwise(false_label)


def has_status(status: Column, expected: str) -> Column:
    """Check whether a status equals ``expected``, ignoring case but not whitespace. Returns false for null."""
    return F.upper(status).eqNullSafe(expected.upper())


def is_answered(disposition: Column) -> Column:
    """Check whether the dialer disposition indicates an answered call."""
    return has_status(disposition, "ANSWERED")


def label_or(name: str, missing: str = NO_LABEL) -> Column:
    """Return the named column with nulls replaced by ``missing``."""
    return F.coalesce(F.col(name), F.lit(missing)).alias(name)
