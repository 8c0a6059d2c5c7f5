"""Roster of customers allocated for collection, which defines the population of every report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.functions.keys import KEY
from duebook.operators.columns import drop_null_keys, with_clean_key, with_text_ids
from duebook.sources.layouts import ALLOCATION
from duebook.sources.tables import Tables


def get_distinct_keys(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct non-null customer IDs with any extra columns. IDs are normalized before deduplication."""
    return drop_null_keys(with_clean_key(df)).select(*extra_cols, KEY).distinct()


def allocation_roster(allocation: DataFrame, text_ids: bool = False) -> DataFrame:
    """Return an allocation's distinct normalized IDs (or text IDs), accepting any known ID column alias."""
    conformed = (
        allocation if KEY in allocation.columns else ALLOCATION.conform(allocation)
    )
    return get_distinct_keys(with_text_ids(conformed) if text_ids else conformed)


def build_roster(tables: Tables) -> DataFrame:
    """Build the roster from the ``allocation_rows`` table."""
    return allocation_roster(tables["allocation_rows"])
