"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from duebook.errors import ConfigurationError
from duebook.sources.filesystem import Location, NewFolder


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder that is deleted when the application exits."""
    folder = NewFolder(Location(spark, checkpoint_root(spark)), "duebook")
    folder.remove_on_exit()
    return folder


def stage(df: DataFrame, location: Location | None = None) -> DataFrame:
    """Materialize a DataFrame as a new Parquet table, by default in its own scratch folder, and read it back.

    This truncates the lineage of a result that is reused or built iteratively, and gives the
    optimizer accurate size statistics.
    """
    location = location or create_scratch_folder(df.sparkSession) / "rows"
    df.write.parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(location.pattern)
