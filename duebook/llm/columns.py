"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_ID = "doc_id"
TEXT = "text"


def temp_column_name() -> str:
    """Generate a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of where or how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def deduplicate_and_key(documents: DataFrame) -> tuple[DataFrame, Column]:
    """Deduplicate documents by ID and text, and return them with a unique key expression.

    The key sorts in ID order. If all IDs are unique and non-null, it is the ID itself; otherwise it includes a
    hash of the text as a tiebreaker.
    """
    id_counts = documents.groupBy(DOC_ID).count()
    if id_counts.filter(F.col(DOC_ID).isNull() | (F.col("count") > 1)).count() == 0:
        return documents, F.col(DOC_ID)
    key = F.struct(
        F.col(DOC_ID).isNull().alias("unnamed"),
        DOC_ID,
        F.xxhash64(TEXT).alias("version"),
    )
    return documents.dropDuplicates([DOC_ID, TEXT]), key
