"""Streaming table sinks with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duebook.sources.batch_tables import AppendTable, KeyedTable, KeyedCombiner
from duebook.sources.filesystem import Location

_BATCH_ID_COLUMN = "updated_in_batch"


def start(
    stream: DataFrame,
    location: Location,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``.

    The checkpoint is stored under the table's location, so the two stay in sync across restarts.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", (location / "_checkpoint").path
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def start_table_sink(
    stream: DataFrame,
    table: AppendTable,
    every: str | None,
    transform: Callable[[DataFrame, int], DataFrame] = lambda df, _: df,
) -> StreamingQuery:
    """Write each micro-batch to a table idempotently, skipping batches replayed after a restart."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.apply(str(batch_id), transform(batch_df, batch_id)):
            # The batch is already written, but Spark only commits its state when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    return start(stream, table.location, write_batch, every)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=5) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def upsert_streaming_aggregate(
    aggregate: DataFrame, keys: Sequence[str], location: Location, every: str | None
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate by key and return the resulting table."""

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("long"))

    table = KeyedTable(
        location, KeyedCombiner("latest", keys, order=[_BATCH_ID_COLUMN])
    )
    await_queries(start_table_sink(aggregate, table, every, with_batch_id))
    return table.read(with_batch_id(aggregate, 0).schema).drop(_BATCH_ID_COLUMN)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation reduces
    them before the shuffle. The current timestamp is fixed per micro-batch and preserved on replay, so a
    row is new exactly when its first-seen and last-seen timestamps are equal.
    """
    timestamped = stream.withColumn("_seen_at", F.current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        (F.min("_seen_at") == F.max("_seen_at")).alias("_is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")
