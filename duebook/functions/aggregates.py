"""Aggregate expressions for selecting or summing rows within a group.

The latest and best rows are selected with ``max`` or ``min`` over a struct rather than a ranking window.
This allows partial aggregation before the shuffle, several selections per ``agg``, and deterministic tie-breaking.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.dates import on_previous_day
from duebook.functions.labels import flag_label, in_label_set

TOTAL_TYPE = "decimal(28,2)"


def latest_row(timestamp: Column, *payload: Column) -> Column:
    """Return the group's latest row as a struct, preserving nulls. Break ties by greatest payload, nulls last."""
    return F.max(F.struct(timestamp, *payload))


def latest_on_previous_day(timestamp: Column, value: Column, as_of: date) -> Column:
    """Return the latest value on the day before ``as_of``. Break ties by greatest value, nulls last."""
    row = F.struct(timestamp.alias("moment"), value.alias("value"))
    return F.max(F.when(on_previous_day(timestamp, as_of), row))["value"]


def best_by_priority(label: Column, priority: Column, timestamp: Column) -> Column:
    """Return the label with the lowest priority value. Break ties by timestamp, then label (ascending, nulls first)."""
    return F.min(
        F.struct(
            priority.alias("priority"), timestamp.alias("moment"), label.alias("label")
        )
    )["label"]


def contactable_label(is_contactable: Column) -> Column:
    """Map a boolean to ``Contactable`` or ``NC`` (not contactable)."""
    return flag_label(is_contactable, "Contactable", "NC")


def contactability(label: Column, contactable_labels: Collection[str]) -> Column:
    """Return ``Contactable`` if any label in the group is in ``contactable_labels``, otherwise ``NC``."""
    return contactable_label(F.bool_or(in_label_set(label, contactable_labels)))


def total(count: Column | str) -> Column:
    """Sum counts, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(count), F.lit(0))


def money_total(amount: Column | str) -> Column:
    """Sum monetary amounts, returning 0 instead of null for empty or all-null input."""
    return total(amount).cast(TOTAL_TYPE)
