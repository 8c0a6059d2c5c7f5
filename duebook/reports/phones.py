"""Reports on customers linked by shared phone numbers in the call records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.features.roster import build_roster
from duebook.functions.dates import in_month_to_date
from duebook.functions.keys import KEY, phone_digits
from duebook.operators.columns import drop_null_keys, drop_nulls
from duebook.operators.graph import (
    connected_components,
    nearest_sources,
    filter_shared_links,
)
from duebook.operators.joins import align_to_roster
from duebook.operators.skew import with_group_aggregates
from duebook.period import DEFAULT_AS_OF
from duebook.sources import feeds
from duebook.sources.scratch import stage
from duebook.sources.tables import Source, Tables, open_tables


def shared_phone_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers who share phone numbers directly or transitively (households, duplicates, wrong numbers).

    ``group_id`` is the smallest customer id in the group. A customer with no shared number forms a group of one.
    """
    edges = stage(
        _calls_with_phone_edges(open_tables(spark, source))
        .select("node", "hub")
        .distinct()
    )
    components = connected_components(filter_shared_links(drop_nulls(edges, "hub")))
    members = (
        edges.select("node")
        .distinct()
        .join(components, "node", "left")
        .select(F.col("node").alias(KEY), F.coalesce("root", "node").alias("group_id"))
    )
    with_group_size = with_group_aggregates(
        members, "group_id", KEY, F.count("*").alias("group_size")
    )
    return with_group_size.select(KEY, "group_id", "group_size")


def tracing_leads(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find the nearest linked account that answered a call for each allocated customer not reached this month.

    ``hops`` counts the shared phone numbers on the path. Both it and ``lead_id`` are null if no path exists.
    """
    tables = open_tables(spark, source)
    is_reached = F.col("answered") & in_month_to_date(F.col("call_at"), as_of)
    edges = stage(
        _calls_with_phone_edges(tables)
        .groupBy("node", "hub")
        .agg(F.bool_or(is_reached).alias("reached"))
    )
    reached_nodes = edges.filter("reached").select("node").distinct()
    leads = nearest_sources(
        filter_shared_links(drop_nulls(edges, "hub")), reached_nodes
    )
    roster_leads = align_to_roster(
        leads.toDF(KEY, "hops", "lead_id"), build_roster(tables)
    )
    return roster_leads.filter(~F.col("hops").eqNullSafe(0))


def _calls_with_phone_edges(tables: Tables) -> DataFrame:
    calls = drop_null_keys(feeds.calls(tables))
    return calls.withColumns(
        {"node": F.col(KEY), "hub": phone_digits(F.col("mobile_number"))}
    )
