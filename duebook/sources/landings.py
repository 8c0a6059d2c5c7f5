"""Incrementally load a feed's unprocessed deliveries into a table, regardless of arrival order.

A delivery is the set of rows that share a ``source_file`` and ``loaded_at``. Each batch writes a manifest of its
deliveries to its own metadata folder and uses the folder name as its batch ID, so the manifest takes effect exactly
when the batch is committed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.errors import JobError
from duebook.functions.aggregates import total
from duebook.operators.columns import union_by_name
from duebook.operators.joins import MAX_BROADCAST_ROWS
from duebook.operators.skew import salted_join
from duebook.sources.batch_tables import AppendTable
from duebook.sources.filesystem import Location, NewFolder
from duebook.sources.scratch import stage

_DELIVERY_KEYS = ["source_file", "loaded_at"]
# A delivery can be split across several of the feed's data files, which may arrive at different times.
_PART_KEYS = [*_DELIVERY_KEYS, "_landed_in"]


class FeedDeliveries:
    """A snapshot of a feed's deliveries. Building it scans only two columns, both with long runs of few values."""

    def __init__(self, feed_df: DataFrame):
        self.feed = feed_df
        self._located = feed_df.withColumn(_PART_KEYS[-1], _file_name(feed_df))
        self._offered = stage(
            self._located.groupBy(*_PART_KEYS).agg(F.count("*").alias("offered"))
        )

    def update(
        self,
        table: AppendTable,
        transform: Callable[[DataFrame], DataFrame],
        *days: date,
    ) -> DataFrame:
        """Transform and append each batch from :meth:`new_batches`, then return the updated table."""
        for batch_id, batch_df in self.new_batches(table, *days):
            table.apply(batch_id, transform(batch_df))
        return table.read(transform(self.feed).schema)

    def new_batches(
        self, table: AppendTable, *days: date
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield a batch ID and DataFrame per day with new data. ``days`` are inclusive cutoffs in ascending order."""
        pending_df = self._pending(table)
        loaded_at = F.col("loaded_at")
        batch_index = F.coalesce(
            *(
                F.when(loaded_at.cast("date") <= F.lit(day), i)
                for i, day in enumerate(days)
            )
        )
        ranges_df = (
            pending_df.filter(batch_index.isNotNull())
            .groupBy(batch_index)
            .agg(
                F.min(loaded_at).cast("string"),
                F.max(loaded_at).cast("string"),
                F.count("*"),
            )
        )
        for _, start, end, part_count in sorted(ranges_df.collect()):
            in_range = loaded_at.between(
                *(
                    F.lit(ts).cast(pending_df.schema["loaded_at"].dataType)
                    for ts in (start, end)
                )
            )
            metadata_dir = NewFolder(table.location / "_batches", "batch")
            manifest_df = stage(
                pending_df.filter(in_range), metadata_dir / "deliveries"
            ).select(*_PART_KEYS)
            batch_df = self._located.filter(in_range)
            if part_count <= MAX_BROADCAST_ROWS:
                batch_df = batch_df.join(
                    F.broadcast(manifest_df), _PART_KEYS, "left_semi"
                )
            else:
                batch_df = salted_join(batch_df, manifest_df, _PART_KEYS, "left_semi")
            yield metadata_dir.name, batch_df.select(self.feed.columns)

    def _pending(self, table: AppendTable) -> DataFrame:
        """Return unprocessed delivery parts. A delivery whose row count hasn't grown is skipped, even if rewritten."""
        if not table.applied_batches:
            return self._offered
        paths = (
            (batch_metadata_dir(table, batch_id) / "deliveries").pattern
            for batch_id in table.applied_batches
        )
        loaded_df = (
            self.feed.sparkSession.read.schema(self._offered.schema)
            .parquet(*paths)
            .toDF(*_PART_KEYS, "taken")
        )
        count_aggs = (total(name).alias(name) for name in ("offered", "taken"))
        parts_df = (
            union_by_name([self._offered, loaded_df])
            .groupBy(*_PART_KEYS)
            .agg(*count_aggs)
        )
        delivery_window = Window.partitionBy(_DELIVERY_KEYS)
        is_new = F.col("taken") == 0
        row_counts = {
            "missing": F.sum(F.col("offered") - F.col("taken")).over(delivery_window),
            "new": F.sum(F.when(is_new, F.col("offered")).otherwise(0)).over(
                delivery_window
            ),
        }
        incomplete_df = stage(
            parts_df.withColumns(row_counts).filter(F.col("missing") > 0)
        )
        if conflict := incomplete_df.filter(F.col("new") != F.col("missing")).first():
            raise JobError(
                f"the delivery {conflict.source_file} of {conflict.loaded_at} has been rewritten with more rows, which can't "
                f"be told from those already in {table.location}; land them under another name or time"
            )
        return incomplete_df.filter(is_new).select(self._offered.columns)


def batch_metadata_dir(table: AppendTable, batch_id: str) -> Location:
    """Return a batch's metadata folder. Files written there before the commit take effect only if it succeeds."""
    return table.location / "_batches" / batch_id


def _file_name(feed_df: DataFrame) -> Column:
    try:
        return feed_df.metadataColumn("_metadata")["file_name"]
    except AnalysisException:
        return F.lit("")
