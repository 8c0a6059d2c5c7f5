"""Purge customer data that the lender no longer has a reason to retain."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import ConfigurationError, MissingInputError
from duebook.features.roster import build_roster
from duebook.functions.aggregates import total
from duebook.functions.keys import KEY
from duebook.operators.columns import (
    clean_key,
    drop_null_keys,
    union_by_name,
    with_clean_key,
)
from duebook.operators.skew import salted_join
from duebook.period import DEFAULT_AS_OF
from duebook.session import run_concurrently
from duebook.sources import feeds
from duebook.sources.filesystem import Location
from duebook.sources.outputs import OutputFolder
from duebook.sources.scratch import stage
from duebook.sources.tables import Source, Tables, open_tables

RETENTION_DAYS = 30

_OWNER = "_owner"


def retention_purge(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    keep_from: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write copies of the five feeds with expired customers removed, and return audit counts per feed.

    A customer is expired if they are in neither the roster nor the collection view and have no row in any feed dated
    on or after ``keep_from`` (default: 30 days before ``as_of``). All their rows, including undated ones, are removed
    by matching on the normalised id; other rows are unchanged. Source tables are never modified, so an interrupted
    run loses no data. The job fails before writing if the roster or collection view is missing, since every customer
    would appear to have left collections.
    """
    tables = open_tables(spark, source)
    outputs = OutputFolder(spark, output_dir)
    if (
        tables.folder is not None
        and Location(spark, tables.folder).uri == outputs.root.uri
    ):
        raise ConfigurationError(
            "the purged feeds need a folder of their own, beside the tables that they come from"
        )
    expired_df = stage(
        _find_expired_customers(
            tables, keep_from or as_of - timedelta(days=RETENTION_DAYS)
        )
    )

    def purge_feed(feed: str) -> Column:
        table = feeds.TABLES[feed]
        keyed_df = tables[table].withColumn(
            _OWNER, clean_key(tables[table], "user_id" if feed == "tickets" else KEY)
        )
        expired_keys = expired_df.filter(F.col(feed) > 0).select(
            F.col(KEY).alias(_OWNER)
        )
        outputs.overwrite_table(
            table,
            salted_join(keyed_df, expired_keys, [_OWNER], "left_anti").drop(_OWNER),
        )
        return F.struct(
            F.lit(feed).alias("feed"),
            total(feed).alias("rows_erased"),
            F.lit(outputs.rows_written[table]).cast("long").alias("rows_kept"),
            F.count_if(F.col(feed) > 0).alias("customers_erased"),
        )

    audit_counts = F.array(*run_concurrently(spark, purge_feed, feeds.TABLES))
    return outputs.write_table(
        "retention_audit", expired_df.agg(F.inline(audit_counts))
    )


def _find_expired_customers(tables: Tables, keep_from: date) -> DataFrame:
    """Return the expired customers with their row count in each feed."""
    roster = build_roster(tables)
    collection_ids = with_clean_key(tables["collection_view"]).select(KEY)
    if roster.isEmpty():
        raise MissingInputError(
            "the roster is empty, so nobody can be told to have left collections"
        )
    is_recent = (F.col("day") >= F.lit(keep_from)).alias("keep")
    activity = (
        reader(tables).select(KEY, is_recent, F.lit(True).alias(feed))
        for feed, reader in feeds.FEED_READERS.items()
    )
    return (
        drop_null_keys(
            union_by_name(
                [
                    *activity,
                    roster.union(collection_ids).withColumn("keep", F.lit(True)),
                ]
            )
        )
        .groupBy(KEY)
        .agg(
            F.count_if("keep").alias("reasons_to_keep"),
            *(F.count(feed).alias(feed) for feed in feeds.FEED_READERS),
        )
        .filter(F.col("reasons_to_keep") == 0)
    )
