"""Apply vectorised functions to text columns in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 2**18
# Fixed overhead added to each row's size, which also caps the number of rows per slice.
ROW_BYTES = 256
BATCH_BYTES = 2**21

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession, size: int = BATCH_BYTES) -> None:
    """Limit Arrow batches sent to Python to about ``size`` bytes, unless the session already sets a limit.

    Spark's default suits short rows. For documents it produces batches of tens of megabytes, and each task holds
    several copies off-heap. Values are never split: an oversized value just ends its batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, size)


def readable(text: Column | str) -> Column:
    """Sanitise text for Python, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def slices(*texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split equal-length arrays into row slices of at most ``size`` bytes, excluding each slice's first row."""
    offsets = np.cumsum(
        sum(pc.binary_length(column).to_numpy().astype(np.int64) for column in texts)
        + ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff(offsets // size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(offsets)])
    )


def apply_text_udf(
    func: Callable[..., pa.Array], result_type: DataType | str, *texts: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it slices of the text columns as arrays without nulls."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in slices(*columns)
            ]
        )

    return F.arrow_udf(apply_in_slices, result_type)(*map(readable, texts))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
