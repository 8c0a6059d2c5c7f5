"""Tests for limiting the size of Arrow batches sent to Python workers."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from duebook.llm.batches import limit_arrow_batch_size

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_batch_size_without_splitting_oversized_text(spark):
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(pc.sum(pc.binary_length(texts)), len(texts))

    session = spark.newSession()
    session.conf.unset(MAX_BATCH_BYTES_KEY)
    limit_arrow_batch_size(session, 10_000)
    text = F.repeat(F.lit("a"), F.when(F.col("id") == 0, 50_000).otherwise(1_000))
    sizes = (
        session.range(200, numPartitions=1)
        .select(F.arrow_udf(batch_bytes, "long")(text))
        .collect()
    )
    first_size, *other_sizes = (size for (size,) in sizes)
    assert first_size == 50_000
    assert len(other_sizes) == 199 and max(other_sizes) <= 11_000


def test_preserves_existing_session_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "1000")
    limit_arrow_batch_size(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1000"
