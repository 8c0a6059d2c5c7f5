"""Column validation and normalisation."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StringType

from duebook.errors import MissingColumnError, MissingKeyError
from duebook.functions.keys import KEY, normalize_key

_TEXT_ID_METADATA_KEY = "kept_as_text"


def require_columns(
    df: DataFrame, table_name: str, columns: Iterable[str] = (), key: str | None = KEY
) -> None:
    """Raise an error naming the table if its key column or any of ``columns`` is missing."""
    actual_columns = df.columns
    if key is not None and key not in actual_columns:
        raise MissingKeyError(
            f"{table_name} has no id column {key}; its columns are {actual_columns}"
        )
    missing_columns = [column for column in columns if column not in actual_columns]
    if missing_columns:
        raise MissingColumnError(
            f"{table_name} lacks the columns {missing_columns}; its columns are {actual_columns}"
        )


def clean_key(df: DataFrame, column: str = KEY) -> Column:
    """Normalise an id column of any type to a string, so that join keys match across feeds."""
    raw_id = F.col(column)
    data_type = df.schema[column].dataType
    if df.schema[column].metadata.get(_TEXT_ID_METADATA_KEY):
        return raw_id
    if isinstance(data_type, IntegralType):
        return raw_id.cast("string")
    if isinstance(data_type, FractionalType):
        # Casting a float to a string can give 1.2345678E7, and pandas stores missing ids as NaN.
        integer_id = raw_id.try_cast("decimal(38,0)")
        return F.when(integer_id == raw_id, integer_id.cast("string")).when(
            ~F.isnan(raw_id), raw_id.cast("string")
        )
    return normalize_key(raw_id)


def with_clean_key(df: DataFrame, column: str = KEY) -> DataFrame:
    """Set ``customer_id`` to the normalised id from ``column``."""
    return df.withColumn(KEY, clean_key(df, column))


def with_text_ids(df: DataFrame, column: str = KEY) -> DataFrame:
    """Treat ids as strings and only trim whitespace, so ``0123`` and ``123`` stay distinct.

    A flag in the column metadata makes downstream transformations skip normalising these ids.
    """
    is_string = isinstance(df.schema[column].dataType, StringType)
    ids = (
        normalize_key(F.col(column), numeric=False)
        if is_string
        else clean_key(df, column)
    )
    return df.withColumn(column, ids).withMetadata(
        column, {_TEXT_ID_METADATA_KEY: True}
    )


def drop_null_keys(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop rows where the customer id or any of ``extra_columns`` is null."""
    return drop_nulls(df, KEY, *extra_columns)


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.where(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def with_optional_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add any missing columns from ``column_types`` as typed nulls."""
    existing = df.columns
    missing = {
        name: F.lit(None).cast(data_type)
        for name, data_type in column_types.items()
        if name not in existing
    }
    return df.withColumns(missing) if missing else df


def drop_colliding_columns(
    df: DataFrame, existing_columns: Collection[str], key: str = KEY
) -> DataFrame:
    """Drop non-key columns that appear in ``existing_columns``. Matching is case-insensitive, as in Spark."""
    reserved_names = {name.lower() for name in existing_columns} - {key.lower()}
    return df.drop(*(name for name in df.columns if name.lower() in reserved_names))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
