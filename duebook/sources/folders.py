"""List a folder of input files as a DataFrame with ``file_path`` and ``modified_at`` columns.

Files come either from an archive table, with their ``content``, or from the file system, with their location. In both
cases the path is prefixed with the logical folder name, ``allocation/`` or ``drops/``.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from duebook.errors import MissingInputError
from duebook.sources import file_access
from duebook.sources.file_access import LISTING_SCHEMA, list_files
from duebook.sources.filesystem import Location
from duebook.sources.scratch import stage
from duebook.sources.tables import Tables

cloudpickle.register_pickle_by_value(file_access)

ALLOCATION_FOLDER = "allocation"
DROP_FOLDER = "drops"

# File formats by lowercase extension.
WORKBOOK_FORMATS = {"xlsx": "workbook", "xls": "workbook"}
ALL_FORMATS = {"csv": "csv", **WORKBOOK_FORMATS}


def is_visible(file_path: Column) -> Column:
    """Return whether a file is a direct child of its folder and is not a dotfile."""
    return file_path.rlike(r"^[^/]+/[^/.][^/]*\z")


def extension(file_path: Column) -> Column:
    """Return a file's last extension in lowercase, or an empty string if it has none."""
    return F.lower(F.regexp_extract(file_path, r"\.([^./]*)\z", 1))


def open_folder(tables: Tables, name: str, path: str | None = None) -> DataFrame:
    """Return the files at ``path``, or those under ``name`` in the ``drop_files`` table if no path is given."""
    return (
        archived_folder(tables["drop_files"], name)
        if path is None
        else read_drop_folder(tables.spark, path, name)
    )


def archived_folder(archive_df: DataFrame, name: str) -> DataFrame:
    """Filter an archive table to the files under one top-level folder."""
    return archive_df.where(F.col("file_path").startswith(f"{name}/"))


def read_drop_folder(
    spark: SparkSession, path: str, name: str = DROP_FOLDER
) -> DataFrame:
    """Snapshot the current listing of a folder or single file, without opening any files."""
    return stage(list_folder(spark, path, name))


def list_folder(spark: SparkSession, path: str, name: str = DROP_FOLDER) -> DataFrame:
    """List a folder lazily. An executor lists it again each time the DataFrame is evaluated."""
    folder = Location(spark, path)
    if not folder.exists():
        raise MissingInputError(f"the folder {folder} does not exist")
    uri = folder.uri
    single_row_df = spark.range(1, numPartitions=1)
    listing_df = single_row_df.mapInArrow(
        lambda _: list_files(uri, name), from_arrow_schema(LISTING_SCHEMA)
    )
    return listing_df.withColumn(
        "modified_at", F.col("modified_at").cast("timestamp_ntz")
    )
