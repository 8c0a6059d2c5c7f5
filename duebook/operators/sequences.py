"""Skew-aware running aggregates and previous/next values over each key's history.

A window partitioned by customer sorts a customer's whole history in one task. Here the history of a
hot key is split into slices, such as hourly buckets, that are processed independently. A small table of
per-slice aggregates supplies each slice with the cumulative value of the preceding slices. Every other
key uses a single slice and costs no more than a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duebook.functions.dates import time_slot

# An aggregate function (``F.sum``, ``F.max`` or ``F.min``) and its input expression.
RunningAggregate = tuple[Callable[[str], Column], Column]

_PAGE_ROWS = 10_000
_SLICE = "_slice"
_IS_ROW = "_is_row"


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by ``keys`` and ordered by ``order``, ascending with nulls first.

    ``slices`` must be non-decreasing in that order. The ``split`` predicate selects the keys to slice and
    must depend only on the key columns. If it is None, no key is split.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slices: Column
    split: Column | None

    @classmethod
    def by_time(
        cls, keys: Sequence[str], order: Sequence[str], hot_keys: Collection
    ) -> SkewAwareWindow:
        """Create a window ordered first by a timestamp, with hourly slices for ``hot_keys`` in the first key column."""
        split = F.col(keys[0]).isin(list(hot_keys)) if hot_keys else None
        return cls(keys, order, time_slot(F.col(order[0]), 60), split)

    def with_preceding(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add aggregates over the rows strictly before each row; they are null for a key's first row."""
        return self._scan(rows, aggregates, F.asc)

    def with_following(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add aggregates over the rows strictly after each row; they are null for a key's last row."""
        return self._scan(rows, aggregates, F.desc)

    def _scan(
        self,
        rows: DataFrame,
        aggregates: dict[str, RunningAggregate],
        sort_direction: Callable[[str], Column],
    ) -> DataFrame:
        def build_window_exprs(
            partition_by: Sequence[str], order_by: Sequence[Column]
        ) -> dict[str, Column]:
            window = (
                Window.partitionBy(*partition_by)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return {
                name: agg_func(name).over(window)
                for name, (agg_func, _) in aggregates.items()
            }

        rows = rows.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        order_by = [sort_direction(name) for name in self.order]
        if self.split is None:
            return rows.withColumns(build_window_exprs(self.keys, order_by))

        sliced_df = rows.withColumns(
            {_SLICE: F.when(self.split, self.slices), _IS_ROW: F.lit(True)}
        )
        prefix_aggregates = (
            sliced_df.filter(self.split)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in aggregates.items()
                )
            )
            .withColumns(
                {
                    **build_window_exprs(self.keys, [sort_direction(_SLICE)]),
                    _IS_ROW: F.lit(False),
                }
            )
        )
        # Each slice's prefix aggregate sorts before its data rows, so the window includes it like any other row.
        return (
            sliced_df.unionByName(prefix_aggregates, allowMissingColumns=True)
            .withColumns(
                build_window_exprs([*self.keys, _SLICE], [F.asc(_IS_ROW), *order_by])
            )
            .filter(_IS_ROW)
            .drop(_SLICE, _IS_ROW)
        )


def explode_numbered_copies(
    rows: DataFrame, keys: Sequence[str], number_column: str, most_copies: int
) -> DataFrame:
    """Repeat each row ``copies`` times (at least once), numbering the copies from ``before + 1``.

    If ``most_copies`` exceeds the page size, the number ranges are split into pages and repartitioned
    before exploding, so that a large group of duplicates is not processed by a single task.
    """
    first = F.col("before") + 1
    last = F.col("before") + F.col("copies")
    if most_copies > _PAGE_ROWS:
        pages = F.sequence(F.floor(first / _PAGE_ROWS), F.floor(last / _PAGE_ROWS))
        rows = rows.withColumn("_page", F.explode(pages)).repartition(*keys, "_page")
        page_start = F.col("_page") * _PAGE_ROWS
        first = F.greatest(first, page_start)
        last = F.least(last, page_start + _PAGE_ROWS - 1)
    return rows.withColumn(number_column, F.explode(F.sequence(first, last))).drop(
        "_page", "before", "copies"
    )


def day_window(
    keys: Sequence[str], day: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a range window between two inclusive day offsets from each row's date; -1 is the previous day.

    Use it on tables already aggregated by day, where the calendar bounds the number of rows per key.
    """
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(day))
        .rangeBetween(start_offset, end_offset)
    )
