"""Spines and gap filling for reports that need rows even where there was no activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.keys import KEY


def build_spine(spark: SparkSession, column_name: str, values: Column) -> DataFrame:
    """Return one row per element of a constant array, such as the days of a month or the feed names."""
    return spark.range(1, numPartitions=1).select(F.explode(values).alias(column_name))


def fill_calendar(
    roster: DataFrame, daily_df: DataFrame, day: str, days: Column
) -> DataFrame:
    """Return one row per roster customer and day in ``days``, with values from ``daily_df`` or nulls.

    ``daily_df`` has at most one row per customer and day of a month. Each customer's rows are collected
    into a small map and the days are exploded after the join, so the dense table is never shuffled.
    """
    measures = [name for name in daily_df.columns if name not in (KEY, day)]
    entries = F.collect_list(F.struct(day, F.struct(*measures)))
    daily_maps = daily_df.groupBy(KEY).agg(F.map_from_entries(entries).alias("by_day"))
    return (
        roster.join(daily_maps, KEY, "left")
        .withColumn(day, F.explode(days))
        .select(KEY, day, F.try_element_at("by_day", F.col(day)).alias("values"))
        .select(KEY, day, "values.*")
    )
